-- The records of each dataset's newest staged file.
WITH newest AS (
    SELECT * FROM staged_files QUALIFY run_ts = max(run_ts) OVER (PARTITION BY dataset)
)
SELECT dataset, run_ts, instanceid, payload
FROM newest JOIN staged_records USING (staged_file_id)

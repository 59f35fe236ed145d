-- Every staged file with its size, and whether it would go live.
WITH sized AS (
    SELECT staged_file_id, dataset, run_ts,
        (SELECT count(*) FROM staged_records r WHERE r.staged_file_id = f.staged_file_id) AS records,
        len(header)::INT AS column_count,
        run_ts = max(run_ts) OVER (PARTITION BY dataset) AS chosen
    FROM staged_files f
)
SELECT *, records = 0 AS is_empty,
    (sum(if(chosen, records, 0)) OVER ())::BIGINT AS total_records,
    total_records > 0 AS ready
FROM sized

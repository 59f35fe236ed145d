-- Each record's stretches of consecutive files with the same payload.
WITH states AS (
    SELECT staged_file_id, instanceid, max(payload) AS payload
    FROM staged_records WHERE instanceid IS NOT NULL GROUP BY ALL
), files AS (
    SELECT *, row_number() OVER in_order AS file_no, lead(run_ts) OVER in_order AS next_run_ts
    FROM staged_files WINDOW in_order AS (PARTITION BY dataset ORDER BY run_ts)
), islands AS (
    SELECT *, file_no - row_number() OVER (
        PARTITION BY dataset, instanceid, payload ORDER BY file_no) AS island
    FROM states JOIN files USING (staged_file_id)
)
SELECT dataset, instanceid,
    (row_number() OVER (PARTITION BY dataset, instanceid ORDER BY min(run_ts)))::INT AS version_no,
    payload, min(run_ts) AS valid_from, arg_max_null(next_run_ts, file_no) AS valid_to
FROM islands
GROUP BY dataset, instanceid, payload, island

-- Each staged file against its dataset's previous one.
WITH states AS (
    SELECT staged_file_id, instanceid, max(payload) AS payload
    FROM staged_records WHERE instanceid IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT *, lag(run_ts) OVER earlier AS previous_run_ts, lag(staged_file_id) OVER earlier AS before
    FROM staged_files WINDOW earlier AS (PARTITION BY dataset ORDER BY run_ts)
), previous AS (
    SELECT pairs.staged_file_id, instanceid, payload AS old_payload
    FROM pairs JOIN states ON states.staged_file_id = pairs.before
), compared AS (
    SELECT * FROM states FULL JOIN previous USING (staged_file_id, instanceid)
)
SELECT dataset, run_ts, previous_run_ts,
    count(payload) FILTER (old_payload IS NULL) AS added,
    count(old_payload) FILTER (payload IS NULL) AS removed,
    count(*) FILTER (payload != old_payload) AS changed,
    count(*) FILTER (payload = old_payload) AS unchanged
FROM pairs LEFT JOIN compared USING (staged_file_id)
GROUP BY ALL

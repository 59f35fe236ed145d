-- Each form's archived runs, and its landed files in the latest run.
WITH files AS (SELECT *, run_ts = max(run_ts) OVER () AS is_latest FROM export_files)
SELECT form_id, count(DISTINCT run_ts) AS archived_runs, max(run_ts) AS last_run_ts,
    count(*) FILTER (is_latest) AS staged_file_count,
    sum(if(is_latest, strlen(body), 0))::BIGINT AS staged_bytes
FROM files
WHERE body IS NOT NULL
GROUP BY ALL

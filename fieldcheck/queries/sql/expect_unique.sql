-- The share of distinct values in each id column.
WITH counted(dataset, column_name, mostly, total_count, unique_count, shared) AS (
    SELECT 'individuals', 'respondent_id', 1::DOUBLE, count(*), count(DISTINCT respondent_id),
        count(*) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY respondent_id) AS copies FROM individuals)
    UNION ALL
    SELECT 'households', 'instanceid', 1::DOUBLE, count(*), count(DISTINCT instanceid),
        count(*) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY instanceid) AS copies FROM households)
    UNION ALL
    SELECT 'visits', 'visit_id', 0.95::DOUBLE, count(*), count(DISTINCT visit_id),
        count(*) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY visit_id) AS copies FROM visits)
)
SELECT dataset, column_name, total_count, unique_count,
    total_count - unique_count AS duplicate_count,
    unique_count / nullif(total_count, 0) AS observed_rate,
    coalesce(observed_rate >= mostly, true) AS success,
    if(success, 0, shared) AS flagged_rows
FROM counted

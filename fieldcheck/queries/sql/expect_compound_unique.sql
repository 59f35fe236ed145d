-- The rows that share a combination of columns with another row.
WITH counted(dataset, total_rows, duplicate_count, flagged_rows) AS (
    SELECT 'households', count(*), count(*) FILTER (copy_no > 1), count(*) FILTER (copies > 1)
    FROM (SELECT row_number() OVER same AS copy_no, count(*) OVER same AS copies FROM households
        WINDOW same AS (PARTITION BY submissiondate, household_id, instanceid))
    UNION ALL
    SELECT 'individuals', count(*), count(*) FILTER (copy_no > 1), count(*) FILTER (copies > 1)
    FROM (SELECT row_number() OVER same AS copy_no, count(*) OVER same AS copies FROM individuals
        WINDOW same AS (PARTITION BY household_id, full_name, if(isnan(age), NULL, age)))
)
SELECT dataset, total_rows, duplicate_count,
    coalesce(duplicate_count / nullif(total_rows, 0), 0) AS duplicate_rate,
    duplicate_count = 0 AS success, flagged_rows
FROM counted

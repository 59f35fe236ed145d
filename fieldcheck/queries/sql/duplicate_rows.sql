-- Each dataset's rows that repeat another in every column.
WITH counted(dataset, total_rows, distinct_rows, repeated_groups) AS (
    SELECT 'households', coalesce(sum(copies), 0)::BIGINT, count(*), count(*) FILTER (copies > 1)
    FROM (SELECT * REPLACE (
            if(isnan(household_income_last_month), NULL, household_income_last_month) AS household_income_last_month),
        count(*) AS copies FROM households GROUP BY ALL)
    UNION ALL
    SELECT 'individuals', coalesce(sum(copies), 0)::BIGINT, count(*), count(*) FILTER (copies > 1)
    FROM (SELECT * REPLACE (
            if(isnan(age), NULL, age) AS age),
        count(*) AS copies FROM individuals GROUP BY ALL)
    UNION ALL
    SELECT 'visits', coalesce(sum(copies), 0)::BIGINT, count(*), count(*) FILTER (copies > 1)
    FROM (SELECT * REPLACE (
            if(isnan(gps_latitude), NULL, gps_latitude) AS gps_latitude,
            if(isnan(gps_longitude), NULL, gps_longitude) AS gps_longitude,
            if(isnan(gps_accuracy), NULL, gps_accuracy) AS gps_accuracy),
        count(*) AS copies FROM visits GROUP BY ALL)
)
SELECT dataset, total_rows, total_rows - distinct_rows AS duplicate_count, repeated_groups
FROM counted

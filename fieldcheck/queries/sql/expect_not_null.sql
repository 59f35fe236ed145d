-- The filled share of each required column.
WITH counted(dataset, column_name, mostly, total, filled) AS (
    SELECT 'households', 'submissiondate', 1::DOUBLE, count(*), count(submissiondate)
    FROM households
    UNION ALL
    SELECT 'households', 'household_id', 1::DOUBLE, count(*), count(household_id)
    FROM households
    UNION ALL
    SELECT 'individuals', 'respondent_id', 1::DOUBLE, count(*), count(respondent_id)
    FROM individuals
    UNION ALL
    SELECT 'individuals', 'industry', 1::DOUBLE, count(*), count(industry)
    FROM individuals
    UNION ALL
    SELECT 'visits', 'enumerator', 0.95::DOUBLE, count(*), count(enumerator)
    FROM visits
    UNION ALL
    SELECT 'visits', 'gps_latitude', 0.95::DOUBLE, count(*), count(if(isnan(gps_latitude), NULL, gps_latitude))
    FROM visits
)
SELECT dataset, column_name, mostly, filled AS non_null_count, total - filled AS null_count,
    filled / nullif(total, 0) AS observed_rate,
    coalesce(observed_rate >= mostly, true) AS success
FROM counted

-- The share of each numeric answer that lies in its range.
WITH counted(dataset, column_name, mostly, total, total_values, values_in_range) AS (
    SELECT 'households', 'household_income_last_month', 1::DOUBLE, count(*),
        count(if(isnan(household_income_last_month), NULL, household_income_last_month)),
        count(*) FILTER (NOT isnan(household_income_last_month)
            AND household_income_last_month BETWEEN 0 AND 4500)
    FROM households
    UNION ALL
    SELECT 'individuals', 'age', 1::DOUBLE, count(*),
        count(if(isnan(age), NULL, age)),
        count(*) FILTER (NOT isnan(age)
            AND age BETWEEN 0 AND 120)
    FROM individuals
    UNION ALL
    SELECT 'visits', 'gps_latitude', 0.98::DOUBLE, count(*),
        count(if(isnan(gps_latitude), NULL, gps_latitude)),
        count(*) FILTER (NOT isnan(gps_latitude)
            AND gps_latitude BETWEEN -90 AND 90)
    FROM visits
    UNION ALL
    SELECT 'visits', 'gps_longitude', 0.98::DOUBLE, count(*),
        count(if(isnan(gps_longitude), NULL, gps_longitude)),
        count(*) FILTER (NOT isnan(gps_longitude)
            AND gps_longitude BETWEEN -180 AND 180)
    FROM visits
)
SELECT dataset, column_name, total_values, values_in_range,
    values_in_range / nullif(total_values, 0) AS observed_rate,
    coalesce(observed_rate >= mostly, true) AS success,
    if(success, 0, total - values_in_range) AS flagged_rows
FROM counted

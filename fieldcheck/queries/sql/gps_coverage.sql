-- The share of visits with a position, and the mean accuracy of those.
SELECT count(*) AS total_rows,
    count(*) FILTER (located) AS valid_rows,
    100 * valid_rows / nullif(total_rows, 0) AS coverage_pct,
    avg(if(isnan(gps_accuracy), NULL, gps_accuracy)) FILTER (located) AS mean_accuracy
FROM (SELECT *, NOT isnan(gps_latitude) AND NOT isnan(gps_longitude) AS located FROM visits)

-- Visits on the globe, by cells of a sixteenth of a degree.
SELECT floor(gps_latitude * 16)::INT AS cell_row, floor(gps_longitude * 16)::INT AS cell_col,
    count(*) AS points,
    count(DISTINCT household_id) AS households_seen,
    avg(if(isnan(gps_accuracy), NULL, gps_accuracy)) FILTER (gps_accuracy >= 0) AS mean_accuracy
FROM visits
WHERE gps_latitude BETWEEN -90 AND 90 AND gps_longitude BETWEEN -180 AND 180
    AND NOT isnan(gps_latitude) AND NOT isnan(gps_longitude)
GROUP BY ALL

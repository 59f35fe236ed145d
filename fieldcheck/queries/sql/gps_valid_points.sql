-- The visits that have both coordinates.
SELECT visit_id, household_id, gps_latitude, gps_longitude
FROM visits
WHERE NOT isnan(gps_latitude) AND NOT isnan(gps_longitude)

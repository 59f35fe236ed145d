-- Each enumerator's distinct visits by day.
SELECT lower(regexp_replace(enumerator, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS account,
    submission_date::DATE AS work_day,
    count(DISTINCT visit_id) AS visit_count,
    count(DISTINCT visit_id) FILTER (NOT isnan(gps_latitude) AND NOT isnan(gps_longitude))
        AS with_position,
    min(submission_date) AS first_submission, max(submission_date) AS last_submission
FROM visits
WHERE account != '' AND submission_date IS NOT NULL
GROUP BY ALL

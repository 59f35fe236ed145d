-- Submissions with a readable time, by dataset and day.
WITH received(dataset, submissiondate) AS (
    SELECT 'households', submissiondate FROM households
    UNION ALL
    SELECT 'individuals', submissiondate FROM individuals
), timed AS (
    SELECT dataset,
        CASE WHEN regexp_full_match(
            submissiondate, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
        THEN try_cast(rtrim(submissiondate, 'Z') AS TIMESTAMP) END AS submitted_at
    FROM received
)
SELECT dataset, submitted_at::DATE AS submission_day, count(*) AS submissions
FROM timed
WHERE submitted_at IS NOT NULL
GROUP BY ALL

-- Each dataset's size and latest readable submission.
WITH measured(dataset_title, records, column_count, latest) AS (
    SELECT 'Households', count(*), 13, max(
        CASE WHEN regexp_full_match(
            submissiondate, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
        THEN try_cast(rtrim(submissiondate, 'Z') AS TIMESTAMP) END)
    FROM households
    UNION ALL
    SELECT 'Individuals', count(*), 12, max(
        CASE WHEN regexp_full_match(
            submissiondate, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
        THEN try_cast(rtrim(submissiondate, 'Z') AS TIMESTAMP) END)
    FROM individuals
    UNION ALL
    SELECT 'Visits', count(*), 7, NULL FROM visits
)
SELECT dataset_title, records, column_count,
    coalesce(strftime(latest, '%Y-%m-%d %H:%M'), 'N/A') AS latest_submission
FROM measured

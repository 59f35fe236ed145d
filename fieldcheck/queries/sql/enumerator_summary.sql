-- Each enumerator's visits to a known household, and their first and last submission.
SELECT enumerator, count(household_id) AS total_submissions,
    min(submission_date) AS first_submission, max(submission_date) AS last_submission
FROM visits
WHERE enumerator IS NOT NULL
GROUP BY ALL

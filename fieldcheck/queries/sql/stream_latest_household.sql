-- Each household's newest submission, and its number of submissions.
SELECT household_id,
    CASE WHEN regexp_full_match(
        submissiondate, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
    THEN try_cast(rtrim(submissiondate, 'Z') AS TIMESTAMP) END AS submitted_at,
    instanceid,
    if(isnan(household_income_last_month), NULL, household_income_last_month) AS household_income_last_month,
    num_household_members,
    count(*) OVER (PARTITION BY household_id) AS submissions
FROM households
WHERE household_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY household_id ORDER BY
    submitted_at DESC NULLS LAST, instanceid DESC NULLS LAST,
    if(isnan(household_income_last_month), NULL, household_income_last_month) DESC NULLS LAST,
    num_household_members DESC NULLS LAST)

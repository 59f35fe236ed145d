-- Each household's latest declared size against its distinct respondents.
WITH declared AS (
    SELECT household_id, num_household_members AS declared_members, true AS known
    FROM households
    QUALIFY 1 = row_number() OVER (PARTITION BY household_id ORDER BY
        CASE WHEN regexp_full_match(
            submissiondate, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?')
        THEN try_cast(rtrim(submissiondate, 'Z') AS TIMESTAMP) END DESC NULLS LAST,
        instanceid DESC NULLS LAST, num_household_members DESC NULLS LAST)
), listed AS (
    SELECT household_id, count(DISTINCT respondent_id) AS people FROM individuals GROUP BY ALL
), visited AS (
    SELECT household_id, count(DISTINCT visit_id) AS calls FROM visits GROUP BY ALL
)
SELECT household_id, declared_members,
    coalesce(people, 0) AS listed_members, coalesce(calls, 0) AS visit_count,
    CASE WHEN known IS NULL THEN 'unknown_household'
        WHEN coalesce(declared_members, 0) < 1 THEN 'undeclared'
        WHEN listed_members = 0 THEN 'no_roster'
        WHEN listed_members = declared_members THEN 'match'
        ELSE 'mismatch' END AS status
FROM declared FULL JOIN listed USING (household_id) FULL JOIN visited USING (household_id)
WHERE household_id IS NOT NULL

-- Ages kept from 0 to 120, and hours read as numbers and capped at 112.
WITH stripped AS (
    SELECT respondent_id, if(isnan(age), NULL, age) AS age, hours_worked,
        regexp_replace(hours_worked, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS text
    FROM individuals
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(text AS DOUBLE) END AS number
    FROM stripped
)
SELECT respondent_id, age, hours_worked,
    CASE WHEN age < 0 THEN 0 WHEN age > 120 THEN 120 ELSE age END AS age_clean,
    CASE WHEN isfinite(number) THEN least(number, 112) END AS hours_clean
FROM parsed

-- Respondent ids grouped by chains of shared telephone numbers.
WITH RECURSIVE holders AS (
    SELECT DISTINCT respondent_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM individuals
    WHERE respondent_id IS NOT NULL AND length(digits) >= 7 AND trim(digits, digits[1]) != ''
), reached(respondent_id, other_id) AS (
    SELECT DISTINCT respondent_id, respondent_id FROM individuals WHERE respondent_id IS NOT NULL
    UNION
    SELECT reached.respondent_id, onward.respondent_id
    FROM reached
    JOIN holders own ON own.respondent_id = reached.other_id
    JOIN holders onward USING (digits)
)
SELECT respondent_id, min(other_id) AS person_id, count(*) AS group_size
FROM reached
GROUP BY ALL

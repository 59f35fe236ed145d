-- Codes for the head's gender mapped to labels, one step only.
SELECT instanceid, head_gender,
    CASE head_gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN '1' THEN 'M' WHEN '2' THEN 'F'
        ELSE head_gender END AS head_gender_clean,
    head_gender IS DISTINCT FROM head_gender_clean AS changed
FROM households

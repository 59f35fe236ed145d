-- Phones cut to their digits, day-first dates turned around, and a word marked.
SELECT respondent_id,
    regexp_replace(phone, '[^0-9]', '', 'g') AS phone_clean,
    regexp_replace(interview_date, '^(\d\d)/(\d\d)/(\d{4})(\n?)$', '\3-\2-\1\4') AS date_clean,
    replace(occupation, 'credit', '$credit') AS occupation_clean
FROM individuals

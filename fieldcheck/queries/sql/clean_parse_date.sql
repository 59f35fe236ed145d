-- Interview dates read year first and day first.
SELECT respondent_id, interview_date,
    CASE WHEN regexp_full_match(interview_date, '\d{4}-\d\d?-\d\d?')
        THEN try_strptime(interview_date, '%Y-%m-%d')::DATE END AS date_default,
    CASE WHEN regexp_full_match(interview_date, '\d\d?/\d\d?/\d{4}')
        THEN try_strptime(interview_date, '%d/%m/%Y')::DATE END AS date_day_first
FROM individuals

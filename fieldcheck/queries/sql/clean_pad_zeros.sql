-- Area codes filled with zeros to six characters, behind a sign.
SELECT respondent_id, area_code,
    regexp_extract(area_code, '^[+-]?') || repeat('0', 6 - length(area_code))
        || regexp_replace(area_code, '^[+-]', '') AS area_code_clean
FROM individuals

-- Names in title case, genders in lower case and industries in upper case.
SELECT respondent_id, full_name,
    CASE WHEN full_name = '' THEN '' ELSE array_to_string(list_transform(
        regexp_extract_all(full_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), '') END AS name_proper,
    lower(gender) AS gender_lower,
    upper(industry) AS industry_upper
FROM individuals

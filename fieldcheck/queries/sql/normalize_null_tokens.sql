-- Households with text stripped, and null tokens and NaN as nulls.
WITH stripped AS (
    SELECT * REPLACE (
        regexp_replace(submissiondate, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS submissiondate,
        regexp_replace(head_gender, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS head_gender,
        regexp_replace(head_education_level, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS head_education_level,
        regexp_replace(main_cooking_fuel, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS main_cooking_fuel,
        regexp_replace(water_source, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS water_source,
        regexp_replace(observations, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS observations,
        regexp_replace(instanceid, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS instanceid,
        regexp_replace(submittername, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
            AS submittername)
    FROM households
)
SELECT * REPLACE (
    nullif(nullif(nullif(submissiondate, ''), 'nan'), 'None') AS submissiondate,
    nullif(nullif(nullif(head_gender, ''), 'nan'), 'None') AS head_gender,
    nullif(nullif(nullif(head_education_level, ''), 'nan'), 'None') AS head_education_level,
    if(isnan(household_income_last_month), NULL, household_income_last_month) AS household_income_last_month,
    nullif(nullif(nullif(main_cooking_fuel, ''), 'nan'), 'None') AS main_cooking_fuel,
    nullif(nullif(nullif(water_source, ''), 'nan'), 'None') AS water_source,
    nullif(nullif(nullif(observations, ''), 'nan'), 'None') AS observations,
    nullif(nullif(nullif(instanceid, ''), 'nan'), 'None') AS instanceid,
    nullif(nullif(nullif(submittername, ''), 'nan'), 'None') AS submittername)
FROM stripped

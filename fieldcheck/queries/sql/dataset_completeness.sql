-- Each dataset's share of cells that are null or NaN.
WITH counted(dataset, total_cells, present) AS (
    SELECT 'households', 13 * count(*),
        count(submissiondate)
        + count(household_id)
        + count(num_household_members)
        + count(num_children_under_5)
        + count(num_children_6_17)
        + count(head_gender)
        + count(head_education_level)
        + count(if(isnan(household_income_last_month), NULL, household_income_last_month))
        + count(main_cooking_fuel)
        + count(water_source)
        + count(observations)
        + count(instanceid)
        + count(submittername)
    FROM households
    UNION ALL
    SELECT 'individuals', 12 * count(*),
        count(respondent_id)
        + count(household_id)
        + count(submissiondate)
        + count(full_name)
        + count(if(isnan(age), NULL, age))
        + count(gender)
        + count(industry)
        + count(occupation)
        + count(hours_worked)
        + count(interview_date)
        + count(area_code)
        + count(phone)
    FROM individuals
    UNION ALL
    SELECT 'visits', 7 * count(*),
        count(visit_id)
        + count(household_id)
        + count(enumerator)
        + count(submission_date)
        + count(if(isnan(gps_latitude), NULL, gps_latitude))
        + count(if(isnan(gps_longitude), NULL, gps_longitude))
        + count(if(isnan(gps_accuracy), NULL, gps_accuracy))
    FROM visits
)
SELECT dataset, total_cells, total_cells - present AS missing_cells,
    coalesce(100 * missing_cells / nullif(total_cells, 0), 0) AS missing_pct,
    100 - missing_pct AS completeness_pct
FROM counted

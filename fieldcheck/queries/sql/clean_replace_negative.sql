-- Negative refusal codes replaced, with the number of replacements in each row.
SELECT instanceid,
    if(num_household_members < 0, 1, num_household_members) AS num_household_members,
    if(num_children_under_5 < 0, 0, num_children_under_5) AS num_children_under_5,
    if(num_children_6_17 < 0, 0, num_children_6_17) AS num_children_6_17,
    if(NOT isnan(household_income_last_month), greatest(household_income_last_month, 0), NULL)
        AS household_income_last_month,
    if(num_household_members < 0, 1, 0) + if(num_children_under_5 < 0, 1, 0)
        + if(num_children_6_17 < 0, 1, 0) + if(household_income_last_month < 0, 1, 0)
        AS cells_changed
FROM households

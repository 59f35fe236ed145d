-- Null genders filled, and two values set where constraints hold.
WITH fixed AS (
    SELECT *,
        coalesce(head_gender, 'unknown') AS gender,
        if(num_household_members = 1 AND num_children_6_17 = 11, 0, num_children_6_17) AS children,
        if(submittername = 'central_office' AND gender = 'unknown', 'piped', water_source) AS water
    FROM households
)
SELECT instanceid, gender AS head_gender, children AS num_children_6_17, water AS water_source,
    (gender IS DISTINCT FROM head_gender)::INT + (children IS DISTINCT FROM num_children_6_17)::INT
        + (water IS DISTINCT FROM water_source)::INT AS cells_changed
FROM fixed

-- Cooking fuels replaced by the first category that their wording points to.
SELECT instanceid, main_cooking_fuel,
    CASE WHEN main_cooking_fuel = 'N/A' THEN 'unknown'
        WHEN main_cooking_fuel LIKE 'wood%' THEN 'wood'
        WHEN main_cooking_fuel LIKE '%coal%' THEN 'charcoal'
        WHEN main_cooking_fuel LIKE '%stove' THEN 'gas'
        ELSE main_cooking_fuel END AS fuel_clean,
    main_cooking_fuel IS DISTINCT FROM fuel_clean AS changed
FROM households

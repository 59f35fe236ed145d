-- The share of each coded answer that comes from its list.
WITH counted(dataset, column_name, mostly, total, total_values, values_in_set, strays) AS (
    SELECT 'individuals', 'gender', 1::DOUBLE, count(*), count(gender),
        count(*) FILTER (listed), count(DISTINCT gender) FILTER (NOT listed)
    FROM (SELECT *, gender IN ('male', 'female') AS listed
        FROM individuals)
    UNION ALL
    SELECT 'households', 'head_gender', 0.75::DOUBLE, count(*), count(head_gender),
        count(*) FILTER (listed), count(DISTINCT head_gender) FILTER (NOT listed)
    FROM (SELECT *, head_gender IN ('male', 'female') AS listed
        FROM households)
    UNION ALL
    SELECT 'households', 'water_source', 0.95::DOUBLE, count(*), count(water_source),
        count(*) FILTER (listed), count(DISTINCT water_source) FILTER (NOT listed)
    FROM (SELECT *, water_source IN ('river', 'rain', 'well', 'borehole', 'vendor', 'piped') AS listed
        FROM households)
)
SELECT dataset, column_name, total_values, values_in_set, strays AS distinct_unexpected,
    values_in_set / nullif(total_values, 0) AS observed_rate,
    coalesce(observed_rate >= mostly, true) AS success,
    if(success, 0, total - values_in_set) AS flagged_rows
FROM counted

-- Every answer outside its list, with its frequency.
WITH strays(dataset, column_name, unexpected_value) AS (
    SELECT 'individuals', 'gender', gender FROM individuals
    WHERE gender NOT IN ('male', 'female')
    UNION ALL
    SELECT 'households', 'head_gender', head_gender FROM households
    WHERE head_gender NOT IN ('male', 'female')
    UNION ALL
    SELECT 'households', 'water_source', water_source FROM households
    WHERE water_source NOT IN ('river', 'rain', 'well', 'borehole', 'vendor', 'piped')
)
SELECT *, count(*) AS occurrences FROM strays GROUP BY ALL

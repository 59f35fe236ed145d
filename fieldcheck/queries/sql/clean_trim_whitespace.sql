-- Typed answers without outer white space, with the number of values that lost some.
WITH stripped AS (
    SELECT *,
        regexp_replace(head_gender, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS gender,
        regexp_replace(water_source, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS water,
        regexp_replace(observations, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS remarks
    FROM households
)
SELECT instanceid, gender AS head_gender, water AS water_source, remarks AS observations,
    if(gender != head_gender, 1, 0) + if(water != water_source, 1, 0)
        + if(remarks != observations, 1, 0) AS cells_changed
FROM stripped

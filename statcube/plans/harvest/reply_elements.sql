-- Every distinct value reply, with its JSON objects if it is usable.
WITH parsed AS (
    SELECT * EXCLUDE (body),
        CASE WHEN http_status < 400 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
        END AS items
    FROM (SELECT DISTINCT * FROM value_replies)
)
SELECT * EXCLUDE (items),
    IF(len([e FOR e IN items IF json_type(e) IS DISTINCT FROM 'OBJECT']) = 0, items[2:], NULL)
        AS cells
FROM parsed

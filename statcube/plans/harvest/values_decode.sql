-- uses: reply_elements
WITH cells AS (
    SELECT reply_id, generate_subscripts(cells, 1)::INT AS cell_no, table_id, territory,
        unnest(cells) AS c
    FROM reply_elements
), fields AS (
    SELECT * EXCLUDE (c),
        c ->> 'NC' AS nc, c ->> 'NN' AS nn, c ->> 'MC' AS mc, c ->> 'MN' AS mn, c ->> 'V' AS v,
        c ->> 'D1C' AS d1c, c ->> 'D1N' AS d1n, c ->> 'D2C' AS d2c, c ->> 'D2N' AS d2n,
        c ->> 'D3C' AS d3c, c ->> 'D3N' AS d3n, c ->> 'D4C' AS d4c, c ->> 'D4N' AS d4n,
        c ->> 'D5C' AS d5c, c ->> 'D5N' AS d5n, c ->> 'D6C' AS d6c, c ->> 'D6N' AS d6n,
        c ->> 'D7C' AS d7c, c ->> 'D7N' AS d7n, c ->> 'D8C' AS d8c, c ->> 'D8N' AS d8n,
        c ->> 'D9C' AS d9c, c ->> 'D9N' AS d9n
    FROM cells
)
SELECT reply_id, cell_no, table_id, territory,
    coalesce(COLUMNS('^([nm][cn]|v|d\d[cn])$'), '') AS "\1"
FROM fields

-- uses: reply_elements
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY table_id) AS table_cells
    FROM (SELECT table_id, unnest(cells) AS cell FROM reply_elements)
), fields AS (
    SELECT table_id, table_cells, unnest(json_keys(cell)) AS field_name,
        unnest(json_type(cell, '$.*')) AS kind
    FROM cells
)
SELECT table_id, field_name, regexp_full_match(field_name, 'NC|NN|MC|MN|V|D[1-9][CN]') AS known,
    count(*) AS present_cells, table_cells - count(*) AS absent_cells,
    count(*) FILTER (kind = 'NULL') AS null_cells
FROM fields GROUP BY table_id, field_name, table_cells

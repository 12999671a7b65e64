-- What the workbooks must hold, straight from the cube.
WITH numbered AS (
    SELECT tabela_id AS table_id, row_ord, coalesce(v, '') AS v,
        concat(tabela_id, '_', tabela_nome) AS title,
        ((row_number() OVER (PARTITION BY tabela_id ORDER BY row_ord) - 1) // 1048575 + 1)::INT
            AS file_no
    FROM cube_cells
)
SELECT table_id, file_no,
    left(regexp_replace(arg_min(title, row_ord), '[^\pL\pN]', '_', 'g'), 31) AS sheet_name,
    count(*) AS row_count, arg_min(v, row_ord) AS first_v, arg_max(v, row_ord) AS last_v,
    sum(length(v))::BIGINT AS v_chars
FROM numbered GROUP BY table_id, file_no

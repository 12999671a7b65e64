-- uses: values_decode
WITH appended AS (
    SELECT 'stored' AS origin, * EXCLUDE (row_ord, harvested_at) FROM cube_cells
    UNION ALL BY NAME
    SELECT 'downloaded' AS origin, table_id AS tabela_id,
        * EXCLUDE (reply_id, cell_no, table_id, territory)
    FROM values_decode
)
SELECT origin, tabela_id, coalesce(COLUMNS(* EXCLUDE (origin, tabela_id)), '') FROM appended

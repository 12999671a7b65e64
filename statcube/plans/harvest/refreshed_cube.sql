-- The cube after every exported series has taken the place of its stored rows, in source order.
-- uses: series_outcomes
WITH merged AS (
    SELECT * FROM cube_cells
    WHERE (tabela_id, concat('n', nc, '/', d1c)) NOT IN (
        SELECT (table_id, territory) FROM series_outcomes WHERE outcome = 'exported')
    UNION ALL BY NAME
    SELECT * FROM export_all
)
SELECT * EXCLUDE (territory, chunk_no, cell_no) REPLACE (
    row_number() OVER (ORDER BY row_ord NULLS LAST, territory, chunk_no, cell_no) AS row_ord)
FROM merged

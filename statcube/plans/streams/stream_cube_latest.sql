-- uses: parsed_cells
SELECT table_id, cell_key, row_ord, harvested_at, v, count(*) OVER cell AS times_seen
FROM parsed_cells
WINDOW cell AS (PARTITION BY table_id, cell_key)
QUALIFY row_number() OVER (cell ORDER BY harvested_at DESC, row_ord DESC) = 1

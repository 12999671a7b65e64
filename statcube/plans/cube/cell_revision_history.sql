-- uses: parsed_cells
WITH flagged AS (
    SELECT table_id, cell_key, harvested_at, row_ord, amount,
        row_number() OVER cell = 1 OR amount IS DISTINCT FROM lag(amount) OVER cell AS starts
    FROM parsed_cells
    WINDOW cell AS (PARTITION BY table_id, cell_key ORDER BY harvested_at, row_ord)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY table_id, cell_key ORDER BY harvested_at, row_ord)::INT AS version_no
    FROM flagged
), versions AS (
    SELECT table_id, cell_key, version_no, min(amount) AS amount,
        min(harvested_at) AS valid_from, count(*) AS row_count
    FROM numbered GROUP BY ALL
)
SELECT table_id, cell_key, version_no, amount, lag(amount) OVER cell AS previous_amount,
    valid_from, lead(valid_from) OVER cell AS valid_to, row_count
FROM versions
WINDOW cell AS (PARTITION BY table_id, cell_key ORDER BY version_no)

-- uses: cube_readings
WITH versions AS (
    SELECT table_id, territory, ref_year, struct_pack(harvested_at, row_ord, amount) AS version
    FROM cube_readings
    WHERE measure_name = 'Domicílios' AND category = '6 moradores ou mais'
), picked AS (
    SELECT selection_id,
        max(version) FILTER (version.harvested_at <= selected_at) AS seen,
        max(version) AS newest
    FROM selections LEFT JOIN versions USING (table_id, territory, ref_year)
    GROUP BY selection_id
)
SELECT selection_id, seen.row_ord AS then_row_ord, seen.amount AS then_amount,
    newest.row_ord AS now_row_ord, newest.amount AS now_amount,
    CASE WHEN seen IS NOT NULL THEN seen.amount IS DISTINCT FROM newest.amount END AS revised
FROM picked

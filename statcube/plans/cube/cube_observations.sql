-- uses: cube_readings
SELECT table_id, territory, ref_year, measure_name, category, amount, row_ord
FROM cube_readings
QUALIFY row_number() OVER (
    PARTITION BY table_id, territory, ref_year, measure_name, category ORDER BY row_ord) = 1

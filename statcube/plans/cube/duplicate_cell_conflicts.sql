-- uses: cube_readings
SELECT table_id, territory, ref_year, measure_name, category,
    count(*) AS copies,
    count(DISTINCT [amount]) AS amount_count,
    min(row_ord) AS kept_row_ord,
    arg_min_null(amount, row_ord) AS kept_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    count(DISTINCT [coalesce(code, '') FOR code IN [d5c, d6c, d7c, d8c, d9c]]) > 1
        AS further_dimensions
FROM cube_readings
GROUP BY table_id, territory, ref_year, measure_name, category
HAVING amount_count > 1

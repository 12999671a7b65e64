-- uses: cube_fact_load
WITH dated AS (
    SELECT *, first(ref_year) OVER series AS first_year, first(amount) OVER series AS baseline
    FROM cube_fact_load WHERE ref_year IS NOT NULL
    WINDOW series AS (
        PARTITION BY table_id, territory, variable_id, dimensions ORDER BY ref_year, row_ord)
), entries AS (
    SELECT *, lower(entry.category_name) = 'total' AS sums_up,
        to_json((table_id, territory, period_code, variable_id,
            dimensions[:dimension_no - 1], dimensions[dimension_no + 1:]))::VARCHAR AS siblings
    FROM (
        SELECT *, generate_subscripts(dimensions, 1)::INT AS dimension_no,
            unnest(dimensions) AS entry
        FROM dated)
), totals AS (
    SELECT siblings, arg_min_null(amount, row_ord) AS total FROM entries WHERE sums_up GROUP BY ALL
)
SELECT table_id, cell_key, dimension_no, territory, ref_year, variable_id, entry.*, amount, total,
    amount / nullif(total, 0) * 100 AS pct_of_total,
    CASE WHEN amount IS NOT NULL
        THEN rank() OVER (PARTITION BY siblings ORDER BY amount DESC NULLS LAST)::INT
    END AS amount_rank,
    first_year,
    (amount / nullif(baseline, 0) - 1) * 100 AS change_pct
FROM entries LEFT JOIN totals USING (siblings)
WHERE NOT sums_up

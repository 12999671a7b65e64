-- uses: cube_readings
WITH latest AS (
    SELECT *, measure_name = 'Domicílios' AS is_count FROM cube_readings
    QUALIFY row_number() OVER (PARTITION BY table_id, territory, ref_year, measure_name, category
        ORDER BY harvested_at DESC, row_ord DESC) = 1
), years AS (
    SELECT table_id, territory, ref_year,
        min(ref_year) OVER (PARTITION BY table_id, territory) AS first_year,
        max(amount) FILTER (is_count AND category = 'Total') AS total,
        max(amount) FILTER (is_count AND category = '6 moradores ou mais') AS six_plus,
        max(amount) FILTER (is_count AND category = '5 moradores') AS five,
        max(amount) FILTER (measure_name = 'Distribuição percentual dos domicílios'
            AND category = '6 moradores ou mais') AS share_pct
    FROM latest GROUP BY table_id, territory, ref_year HAVING bool_or(is_count)
)
SELECT *,
    six_plus - first_value(six_plus) OVER line AS change_abs,
    (six_plus / nullif(first_value(six_plus) OVER line, 0) - 1) * 100 AS change_pct,
    six_plus / nullif(six_plus + five, 0) * 100 AS share_inside_five_plus,
    six_plus - five AS gap_vs_five,
    six_plus / nullif(five, 0) * 100 AS ratio_vs_five
FROM years
WINDOW line AS (PARTITION BY table_id, territory ORDER BY ref_year)
QUALIFY lead(ref_year) OVER line IS NULL

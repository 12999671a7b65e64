-- uses: measure_pairs, household_shares
WITH years AS (
    SELECT table_id, territory, ref_year,
        min(ref_year) OVER (PARTITION BY table_id, territory) AS first_year,
        max(count_amount) FILTER (category = 'Total') AS total,
        max(count_amount) FILTER (category = '6 moradores ou mais') AS six_plus,
        max(count_amount) FILTER (category = '5 moradores') AS five
    FROM measure_pairs GROUP BY table_id, territory, ref_year
), baselines AS (
    SELECT table_id, territory, six_plus AS baseline FROM years WHERE ref_year = first_year
), shares AS (
    SELECT * FROM household_shares WHERE category = '6 moradores ou mais'
)
SELECT years.*,
    amount AS share_pct,
    six_plus - baseline AS change_abs,
    (six_plus / nullif(baseline, 0) - 1) * 100 AS change_pct,
    six_plus / nullif(six_plus + five, 0) * 100 AS share_inside_five_plus,
    six_plus - five AS gap_vs_five,
    amount AS per_100_households,
    six_plus / nullif(five, 0) * 100 AS ratio_vs_five
FROM years
JOIN baselines USING (table_id, territory)
LEFT JOIN shares USING (table_id, territory, ref_year)

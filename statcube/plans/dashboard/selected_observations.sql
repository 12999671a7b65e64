-- Each distinct selection with every count and share of its series.
-- uses: household_counts, household_shares, size_bands
WITH amounts AS (
    SELECT *, 'count' AS kind FROM household_counts
    UNION ALL SELECT *, 'share' FROM household_shares
)
SELECT selection_id, table_id, territory, metric, kind, band, category, a.ref_year, amount,
    s.ref_year <> 0 AND len(categories) > 0 AS active,
    s.ref_year = a.ref_year AS in_year,
    a.ref_year BETWEEN start_year AND end_year AS in_range,
    list_contains(categories, category) AS listed
FROM (SELECT DISTINCT * FROM selections) s
JOIN amounts a USING (table_id, territory)
LEFT JOIN size_bands USING (category)

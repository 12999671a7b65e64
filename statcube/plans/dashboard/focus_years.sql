-- The first and last year in which each series counts the focus band.
-- uses: household_counts
SELECT table_id, territory, min(ref_year) AS first_year, max(ref_year) AS ref_year
FROM household_counts
WHERE category = '6 moradores ou mais'
GROUP BY table_id, territory

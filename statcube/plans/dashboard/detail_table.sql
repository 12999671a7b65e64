-- uses: household_counts, household_shares, size_bands
WITH years AS (
    SELECT DISTINCT table_id, territory, ref_year FROM household_counts
), present AS (
    SELECT DISTINCT table_id, territory, category,
        dense_rank() OVER (PARTITION BY table_id, territory ORDER BY band)::INT AS pos
    FROM household_counts JOIN size_bands USING (category)
)
SELECT table_id, territory, ref_year, pos, category,
    replace(format('{:,.0f}', IF(c.amount = 0, 0, c.amount)), ',', '.') AS count_text,
    replace(format('{:.1f}%', IF(s.amount = 0, 0, s.amount)), '.', ',') AS share_text,
    IF(category = '6 moradores ou mais', 'Grupo focal', '') AS note
FROM years
JOIN present USING (table_id, territory)
LEFT JOIN household_counts c USING (table_id, territory, ref_year, category)
LEFT JOIN household_shares s USING (table_id, territory, ref_year, category)

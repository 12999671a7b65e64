-- uses: selected_observations
SELECT selection_id, row_number() OVER (PARTITION BY selection_id ORDER BY band)::INT AS pos,
    category, amount
FROM selected_observations SEMI JOIN household_counts USING (table_id, territory, category)
WHERE active AND in_year AND band IS NOT NULL AND kind = IF(metric = 'count', 'count', 'share')

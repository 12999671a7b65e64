-- uses: selected_observations
SELECT selection_id,
    row_number() OVER (
        PARTITION BY selection_id ORDER BY band NULLS LAST, category, ref_year)::INT AS pos,
    category, ref_year, amount
FROM selected_observations
WHERE active AND in_range AND listed AND kind = IF(metric = 'count', 'count', 'share')

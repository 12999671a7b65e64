-- uses: selected_observations
SELECT selection_id, row_number() OVER (PARTITION BY selection_id ORDER BY ref_year)::INT AS pos,
    ref_year, amount
FROM selected_observations
WHERE active AND in_range AND band = 6 AND kind = IF(metric = 'share', 'share', 'count')

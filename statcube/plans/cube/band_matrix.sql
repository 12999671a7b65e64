-- uses: household_counts, size_bands
SELECT table_id, territory, ref_year,
    max(amount) FILTER (band = 1) AS size_1,
    max(amount) FILTER (band = 2) AS size_2,
    max(amount) FILTER (band = 3) AS size_3,
    max(amount) FILTER (band = 4) AS size_4,
    max(amount) FILTER (band = 5) AS size_5,
    max(amount) FILTER (band = 6) AS size_6,
    max(amount) FILTER (category = 'Total') AS total,
    CASE WHEN count(band) FILTER (amount >= 0) = 6
        THEN sum(band * amount) / nullif(sum(amount) FILTER (band IS NOT NULL), 0)
    END AS min_mean_size
FROM household_counts LEFT JOIN size_bands USING (category)
GROUP BY table_id, territory, ref_year
HAVING count(band) > 0

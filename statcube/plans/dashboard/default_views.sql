-- uses: year_views, household_counts, size_bands
WITH counts AS (
    SELECT *, max(ref_year) OVER (PARTITION BY table_id, territory) AS latest_year
    FROM household_counts LEFT JOIN size_bands USING (category)
), charts AS (
    SELECT table_id, territory, min(ref_year) AS first_year, latest_year,
        list(struct_pack(ref_year, amount) ORDER BY ref_year) FILTER (band = 6) AS trend,
        list(struct_pack(category, amount) ORDER BY band)
            FILTER (band IS NOT NULL AND ref_year = latest_year) AS distribution,
        list(struct_pack(category, ref_year, amount) ORDER BY band, ref_year)
            FILTER (band >= 3) AS comparison
    FROM counts GROUP BY ALL
)
SELECT table_id, territory, first_year, latest_year, cards, story,
    coalesce(trend, []) AS trend,
    coalesce(distribution, []) AS distribution,
    coalesce(comparison, []) AS comparison,
    coalesce(detail, []) AS detail
FROM charts JOIN year_views USING (table_id, territory)
WHERE ref_year = latest_year

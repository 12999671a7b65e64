-- uses: year_views, trend_series, distribution_ordinal, comparison_series
WITH asked AS (
    SELECT DISTINCT *, coalesce(ref_year <> 0 AND len(categories) > 0, false) AS active
    FROM selections
), trends AS (
    SELECT selection_id, list(struct_pack(ref_year, amount) ORDER BY pos) AS trend
    FROM trend_series GROUP BY ALL
), distributions AS (
    SELECT selection_id, list(struct_pack(category, amount) ORDER BY pos) AS distribution
    FROM distribution_ordinal GROUP BY ALL
), comparisons AS (
    SELECT selection_id, list(struct_pack(category, ref_year, amount) ORDER BY pos) AS comparison
    FROM comparison_series GROUP BY ALL
), answers AS (
    SELECT * FROM asked
    JOIN year_views USING (table_id, territory, ref_year)
    LEFT JOIN trends USING (selection_id)
    LEFT JOIN distributions USING (selection_id)
    LEFT JOIN comparisons USING (selection_id)
    WHERE active
)
SELECT selection_id,
    CASE WHEN NOT asked.active THEN 'inactive' WHEN cards IS NULL THEN 'no_data' ELSE 'ok' END
        AS outcome,
    coalesce(cards, []) AS cards,
    coalesce(story, []) AS story,
    coalesce(trend, []) AS trend,
    coalesce(distribution, []) AS distribution,
    coalesce(comparison, []) AS comparison,
    coalesce(detail, []) AS detail
FROM asked LEFT JOIN answers USING (selection_id)

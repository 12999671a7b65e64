-- uses: household_counts, household_shares, size_bands
WITH counts AS (
    SELECT table_id, territory,
        list_sort(list(DISTINCT ref_year)) AS ref_years,
        coalesce(list_sort(list(DISTINCT category) FILTER (band IS NOT NULL)), []) AS categories,
        count(*) AS n, count(*) - count(amount) AS missing
    FROM household_counts LEFT JOIN size_bands USING (category)
    GROUP BY table_id, territory
), shares AS (
    SELECT table_id, territory, count(*) AS n, count(*) - count(amount) AS missing
    FROM household_shares GROUP BY table_id, territory
)
SELECT table_id, territory, ref_years, ref_years[1] AS first_year, ref_years[-1] AS latest_year,
    categories, counts.n AS count_rows, coalesce(shares.n, 0) AS share_rows,
    counts.missing + coalesce(shares.missing, 0) AS null_amounts
FROM counts LEFT JOIN shares USING (table_id, territory)

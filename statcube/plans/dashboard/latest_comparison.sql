-- uses: focus_years
WITH wanted AS (
    SELECT *, unnest([1, 2, 3]) AS pos,
        unnest(['5 moradores', '6 moradores ou mais', 'Total']) AS category
    FROM focus_years
)
SELECT table_id, territory, pos, ref_year AS latest_year, category, amount
FROM wanted LEFT JOIN household_counts USING (table_id, territory, ref_year, category)

-- uses: household_shares, size_bands
WITH centred AS (
    SELECT table_id, territory, category, ref_year, amount,
        list_sort(list(amount) OVER line) AS sorted,
        (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2 AS median_amount
    FROM household_shares JOIN size_bands USING (category)
    WHERE amount IS NOT NULL
    WINDOW line AS (PARTITION BY table_id, territory, category)
), spread AS (
    SELECT *, list_sort([abs(x - median_amount) FOR x IN sorted]) AS gaps,
        (gaps[(len(gaps) + 1) // 2] + gaps[len(gaps) // 2 + 1]) / 2 AS median_deviation
    FROM centred WHERE len(sorted) >= 5
)
SELECT * EXCLUDE (sorted, gaps), 0.6745 * (amount - median_amount) / median_deviation AS z_score
FROM spread
WHERE median_deviation >= 1e-9 AND abs(z_score) > 3.5

-- uses: household_counts
WITH steps AS (
    SELECT *, lag(ref_year) OVER line AS previous_year, lag(amount) OVER line AS p
    FROM household_counts WHERE amount IS NOT NULL
    WINDOW line AS (PARTITION BY table_id, territory, category ORDER BY ref_year)
)
SELECT table_id, territory, category, ref_year, amount, previous_year,
    amount - p AS change_abs,
    (amount / nullif(p, 0) - 1) * 100 AS change_pct,
    CASE WHEN p > 0 AND amount >= 0
        THEN (pow(amount / p, 1 / (ref_year - previous_year)) - 1) * 100 END AS annual_pct
FROM steps

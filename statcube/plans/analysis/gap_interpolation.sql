-- uses: household_counts, household_shares
WITH known AS (
    SELECT * FROM (
        SELECT *, 'count' AS metric FROM household_counts
        UNION ALL SELECT *, 'share' FROM household_shares)
    WHERE category = '6 moradores ou mais' AND amount IS NOT NULL
), calendar AS (
    SELECT table_id, territory, metric,
        unnest(generate_series(min(ref_year), max(ref_year)))::INT AS y
    FROM known GROUP BY table_id, territory, metric
), around AS (
    SELECT table_id, territory, metric, y,
        max(struct_pack(ref_year, amount)) FILTER (ref_year <= y) AS a,
        min(struct_pack(ref_year, amount)) FILTER (ref_year >= y) AS b
    FROM calendar JOIN known USING (table_id, territory, metric) GROUP BY ALL
)
SELECT table_id, territory, metric, y AS ref_year,
    IF(a.ref_year = y, a.amount,
        a.amount + (b.amount - a.amount) * (y - a.ref_year) / (b.ref_year - a.ref_year)) AS amount,
    a.ref_year <> y AS interpolated
FROM around

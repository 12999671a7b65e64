-- The slope is spelt out because regr_slope depends on row order next to a very large value.
-- uses: household_shares
WITH centred AS (
    SELECT *, ref_year - avg(ref_year) OVER (PARTITION BY table_id, territory) AS x
    FROM household_shares
    WHERE category = '6 moradores ou mais' AND amount IS NOT NULL
), points AS (
    SELECT *, sum(x * amount) OVER line / sum(x * x) OVER line AS b, avg(amount) OVER line AS a
    FROM centred
    WINDOW line AS (PARTITION BY table_id, territory)
), fits AS (
    SELECT table_id, territory, b, count(*)::INT AS point_count, max(ref_year) + 1 AS next_year,
        a + b * (max(x) + 1) AS ahead, sqrt(avg(pow(amount - a - b * x, 2))) AS error
    FROM points GROUP BY table_id, territory, a, b HAVING point_count >= 3
)
SELECT table_id, territory, point_count, IF(abs(b) < 1e-6, 0, b) AS slope, next_year,
    IF(abs(ahead) < 1e-6, 0, ahead) AS projected_share, IF(error < 1e-6, 0, error) AS rmse
FROM fits

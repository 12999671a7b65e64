-- uses: measure_pairs
WITH totals AS (
    SELECT table_id, territory, ref_year, count_amount AS total
    FROM measure_pairs WHERE category = 'Total'
), sums AS (
    SELECT table_id, territory, ref_year, total, count(*)::INT AS member_count,
        IF(bool_or(count_amount IS NULL), NULL, sum(count_amount)) AS added,
        max(abs(share_amount - count_amount / nullif(total, 0) * 100)) AS gap
    FROM measure_pairs JOIN totals USING (table_id, territory, ref_year)
    WHERE category <> 'Total' GROUP BY table_id, territory, ref_year, total
)
SELECT * EXCLUDE (added, gap), round(added, 6) AS member_sum, round(added - total, 6) AS difference,
    CASE WHEN difference IS NULL THEN 'incomplete'
        WHEN abs(difference) <= (member_count + 1) / 2 THEN 'ok' ELSE 'mismatch' END AS verdict,
    IF(gap < 1e-9, 0, gap) AS max_share_gap
FROM sums

-- uses: household_counts
WITH sums AS (
    SELECT p.*, count(*)::INT AS child_count, count(c.amount)::INT AS reporting_count,
        sum(c.amount) AS added
    FROM household_counts p
    JOIN territories t ON t.parent_territory = p.territory AND t.territory <> p.territory
    LEFT JOIN household_counts c ON c.territory = t.territory AND c.table_id = p.table_id
        AND c.ref_year = p.ref_year AND c.category = p.category
    GROUP BY ALL HAVING count(c.territory) > 0
)
SELECT * EXCLUDE (added), round(added, 6) AS child_sum,
    IF(reporting_count = child_count, round(added - amount, 6), NULL) AS difference,
    CASE WHEN difference IS NULL THEN 'incomplete'
        WHEN abs(difference) <= (child_count + 1) / 2 THEN 'ok' ELSE 'mismatch' END AS verdict
FROM sums

-- uses: household_counts, size_bands
WITH RECURSIVE walks (territory, ancestor, seen) AS (
    SELECT territory, territory, [territory] FROM territories
    UNION ALL
    SELECT w.territory, p.territory, list_append(seen, p.territory)
    FROM walks w
    JOIN territories t ON t.territory = w.ancestor
    JOIN territories p ON p.territory = t.parent_territory
    WHERE NOT list_contains(seen, p.territory)
), raised AS (
    SELECT household_counts.*, ancestor, len(seen) - 1 AS steps
    FROM household_counts JOIN walks USING (territory)
    WHERE amount IS NOT NULL AND len(seen) > 1
        AND (category = 'Total' OR category IN (SELECT category FROM size_bands))
)
SELECT r.table_id, r.ancestor AS territory, r.ref_year, r.category, count(*) AS source_count,
    round(sum(r.amount), 6) AS rolled_amount, max(r.steps)::INT AS max_depth
FROM raised r
ANTI JOIN raised finer ON finer.ancestor = r.territory AND finer.table_id = r.table_id
    AND finer.ref_year = r.ref_year AND finer.category = r.category
GROUP BY ALL

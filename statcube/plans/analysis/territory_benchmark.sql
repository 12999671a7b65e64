-- uses: indicator_snapshot
SELECT s.table_id, s.territory, s.ref_year, s.share_pct, t.parent_territory,
    s.share_pct - p.share_pct AS parent_gap,
    s.share_pct - c.share_pct AS country_gap,
    s.six_plus / nullif(p.six_plus, 0) * 100 AS parent_weight_pct
FROM indicator_snapshot s
LEFT JOIN territories t ON t.territory = s.territory
LEFT JOIN indicator_snapshot p
    ON p.table_id = s.table_id AND p.ref_year = s.ref_year AND p.territory = t.parent_territory
LEFT JOIN indicator_snapshot c
    ON c.table_id = s.table_id AND c.ref_year = s.ref_year AND c.territory = 'n1/1'
WHERE s.share_pct IS NOT NULL

-- uses: indicator_snapshot
WITH ranked AS (
    SELECT table_id, territory, ref_year, level_code, share_pct,
        rank() OVER (peers ORDER BY share_pct DESC)::INT AS share_rank,
        count(*) OVER peers::INT AS peer_count,
        median(share_pct) OVER peers AS peer_median
    FROM indicator_snapshot JOIN territories USING (territory)
    WHERE share_pct IS NOT NULL
    WINDOW peers AS (PARTITION BY table_id, ref_year, level_code)
)
SELECT *, lag(share_rank) OVER (PARTITION BY table_id, territory ORDER BY ref_year) - share_rank
    AS rank_change
FROM ranked

-- uses: series_outcomes
WITH stored AS (
    SELECT tabela_id AS table_id, concat('n', nc, '/', d1c) AS territory, count(*) AS n
    FROM cube_cells GROUP BY ALL
)
SELECT table_id, territory,
    CASE WHEN outcome IS NULL THEN 'untouched' WHEN outcome = 'failed' THEN 'failed'
        WHEN n IS NULL THEN 'added' ELSE 'replaced' END AS change_kind,
    coalesce(n, 0) AS rows_before,
    IF(outcome = 'exported', cell_count, rows_before) AS rows_after
FROM stored FULL JOIN series_outcomes USING (table_id, territory)

-- What a full export does with each requested series.
-- uses: export_all
WITH sizes AS (
    SELECT tabela_id AS table_id, territory, count(*) AS n FROM export_all GROUP BY ALL
)
SELECT table_id, territory, IF(reason IS NULL, 'exported', 'failed') AS outcome,
    coalesce(n, 0) AS cell_count
FROM requested_series
LEFT JOIN export_failure_log USING (table_id, territory)
LEFT JOIN sizes USING (table_id, territory)

-- The tables and territories of a full export.
-- uses: catalog_refresh
SELECT table_id, 'n1/1' AS territory, table_name FROM catalog_refresh
UNION
SELECT table_id, territory, table_name
FROM catalog_refresh JOIN value_replies USING (table_id) WHERE NOT sliced

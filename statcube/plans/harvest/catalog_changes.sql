-- uses: catalog_refresh
WITH earliest AS (
    SELECT table_id, first(table_name ORDER BY url, link_no) AS old_name
    FROM page_links WHERE is_earliest GROUP BY table_id
)
SELECT table_id,
    CASE WHEN old_name IS NULL THEN 'added' WHEN table_name IS NULL THEN 'removed'
        ELSE 'renamed' END AS change_kind,
    old_name, table_name AS new_name
FROM earliest FULL JOIN catalog_refresh USING (table_id)
WHERE old_name IS DISTINCT FROM table_name

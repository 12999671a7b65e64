-- uses: page_links
SELECT table_id, table_name, table_url
FROM page_links WHERE is_latest
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY url, link_no) = 1

-- uses: judged_fetches, page_links
WITH addresses AS (
    SELECT table_id, IF(starts_with(href, 'http'), '', 'https://servico.example') || href AS table_url
    FROM page_links WHERE is_latest
    QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY url, link_no) = 1
)
SELECT stage, fetch_id, fetched_at, table_id, table_url, http_status, error_kind,
    IF(error_kind = 'bad_status', body, NULL) AS service_text,
    CASE error_kind WHEN 'no_answer' THEN 'no answer came'
        WHEN 'bad_status' THEN 'refused with HTTP ' || http_status
        ELSE 'HTTP ' || http_status || ', but ' || complaint END AS error_text,
    first(error_kind IS NULL) OVER (
        PARTITION BY stage, request ORDER BY fetched_at DESC, fetch_id DESC) AS recovered
FROM judged_fetches LEFT JOIN addresses USING (table_id)
QUALIFY error_kind IS NOT NULL

-- The named table links of every good page. Patterns are enough for closed tags and the common
-- entities; the query itself parses the HTML.
WITH anchors AS (
    SELECT page_id, url,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) = 1 AS is_earliest,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
            AS is_latest,
        regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', ' ', 'g'),
            '(?is)<a\s.*?</a>') AS found
    FROM catalog_pages WHERE http_status < 400 AND html IS NOT NULL
), links AS (
    SELECT *, unnest(found) AS anchor, generate_subscripts(found, 1) AS link_no FROM anchors
), parts AS (
    SELECT *, regexp_extract(anchor, '(?i)\shref\s*=\s*["'']?([^"''\s>]*)', 1) AS href,
        array_to_string([
            CASE
                WHEN token LIKE '<%' THEN ' '
                WHEN token LIKE '&#%' THEN chr(('0' || token[3:-2])::INT)
                ELSE coalesce(
                    map(['&amp;', '&lt;', '&gt;', '&quot;', '&nbsp;'],
                        ['&', '<', '>', '"', ' '])[token],
                    token)
            END
            FOR token IN regexp_extract_all(anchor, '(?s)<("[^"]*"|[^>"])*>|&#?\w+;|.')
        ], '') AS shown
    FROM links
)
SELECT url, link_no, is_earliest, is_latest, href,
    try_cast(regexp_extract(href, '/tabela/(\d+)$', 1) AS BIGINT) AS table_id,
    trim(regexp_replace(shown, '[\s\v\x{85}\pZ]+', ' ', 'g')) AS table_name,
    IF(starts_with(href, 'http'), '', 'https://dados.example') || href AS table_url
FROM parts
WHERE table_id IS NOT NULL AND NOT regexp_full_match(table_name, '\d*')

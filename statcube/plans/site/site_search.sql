-- uses: search_snippets
WITH hits AS (
    SELECT request_id, hit_pos, split_part(href, '#', 1) AS page_href,
        row_number() OVER (PARTITION BY request_id, page_href
            ORDER BY contains(href, '#'), hit_pos)::INT AS item_pos
    FROM search_ranked
), found_pages AS (
    SELECT request_id, page_href,
        row_number() OVER (PARTITION BY request_id ORDER BY min(hit_pos))::INT AS page_pos,
        greatest(count(*) - 3, 0)::INT AS hidden_hits,
        count(*) OVER (PARTITION BY request_id)::INT AS matching_pages
    FROM hits GROUP BY request_id, page_href
)
SELECT request_id, page_pos, item_pos, page_href, entry_id, title, section_title, snippet,
    hidden_hits, matching_pages
FROM hits
JOIN found_pages USING (request_id, page_href)
JOIN search_snippets USING (request_id, hit_pos)
JOIN search_entries USING (entry_id)
WHERE item_pos <= 3

-- uses: search_ranked
WITH found AS (
    SELECT request_id, hit_pos, entry_id, entry_text, length(query_text) AS n,
        instr(replace(lower(entry_text), 'ς', 'σ'), replace(lower(query_text), 'ς', 'σ')) AS place,
        entry_text[1:place - 1] AS lead_in
    FROM search_ranked
    JOIN (SELECT DISTINCT request_id, query_text FROM site_requests) USING (request_id)
    JOIN search_entries USING (entry_id)
), wrapped AS (
    SELECT *,
        IF(place <= 50, lead_in, regexp_extract(lead_in, '[^ ,:]*$'))
            || '<mark class=''search-match''>' || entry_text[place:place + n - 1] || '</mark>'
            || entry_text[place + n:] AS whole,
        whole[1:234] || regexp_extract(whole[235:], '^[^ ,:]*') AS clipped
    FROM found
)
SELECT request_id, hit_pos, entry_id, coalesce(place > 0, false) AS marked,
    IF(marked, clipped || IF(clipped = whole, '', '…'), entry_text) AS snippet
FROM wrapped

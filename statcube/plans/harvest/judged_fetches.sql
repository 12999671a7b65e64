-- Every distinct fetch of a harvest, with its request and the kind of its error, if any.
-- uses: reply_elements
WITH fetches AS (
    SELECT 'catalog' AS stage, page_id AS fetch_id, fetched_at, NULL::BIGINT AS table_id,
        to_json({url: url}) AS request, http_status, html AS body, html IS NOT NULL AS is_usable,
        'there was no page' AS complaint
    FROM catalog_pages
    UNION
    SELECT 'descriptor', reply_id, fetched_at, table_id,
        to_json({table_id: table_id, endpoint: endpoint}), http_status, body,
        CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END,
        'the body is not one JSON object'
    FROM descriptor_replies
    UNION
    SELECT 'values', reply_id, fetched_at, table_id,
        to_json({table_id: table_id, territory: territory, sliced: sliced, chunk_no: chunk_no}),
        http_status, body,
        reply_id IN (SELECT reply_id FROM reply_elements WHERE cells IS NOT NULL),
        'the body is not one JSON array of objects'
    FROM value_replies
)
SELECT * REPLACE (request::VARCHAR AS request),
    CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'bad_status'
        WHEN NOT is_usable THEN 'bad_body' END AS error_kind
FROM fetches

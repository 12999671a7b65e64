-- uses: request_manifest, reply_elements
WITH latest AS (
    SELECT *, count(*) OVER request AS attempts
    FROM reply_elements WHERE NOT sliced
    WINDOW request AS (PARTITION BY table_id, territory, chunk_no)
    QUALIFY row_number() OVER (request ORDER BY fetched_at DESC, reply_id DESC) = 1
)
SELECT table_id, territory, chunk_no,
    CASE WHEN reply_id IS NULL THEN 'no_reply' WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status >= 400 THEN 'bad_status' WHEN cells IS NULL THEN 'bad_body'
        ELSE 'ok' END AS outcome,
    reply_id, http_status, coalesce(attempts, 0) AS attempts, len(cells) AS cell_count
FROM request_manifest LEFT JOIN latest USING (table_id, territory, chunk_no)

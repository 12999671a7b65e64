-- uses: requested_series, values_fetch
SELECT table_id, territory, table_name, coalesce(outcome, 'no_descriptor') AS reason, chunk_no,
    CASE reason
        WHEN 'no_descriptor' THEN 'neither endpoint described the table'
        WHEN 'no_reply' THEN 'request ' || chunk_no || ' was never answered'
        WHEN 'timeout' THEN 'request ' || chunk_no || ' got no answer'
        WHEN 'bad_status' THEN 'request ' || chunk_no || ' got HTTP ' || http_status
        ELSE 'request ' || chunk_no || ' got no JSON array of objects'
    END AS error_text
FROM requested_series LEFT JOIN values_fetch USING (table_id, territory)
WHERE outcome IS DISTINCT FROM 'ok'
QUALIFY row_number() OVER (PARTITION BY table_id, territory ORDER BY chunk_no) = 1

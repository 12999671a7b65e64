-- uses: request_manifest_sliced, values_decode
WITH latest AS (
    SELECT * FROM reply_elements WHERE sliced AND chunk_no = 0
    QUALIFY row_number() OVER (
        PARTITION BY table_id, territory ORDER BY fetched_at DESC, reply_id DESC) = 1
), years AS (
    SELECT reply_id, max(trunc(try_cast(d2n AS DOUBLE)))::INT AS focus_year
    FROM values_decode
    WHERE d3n = 'Domicílios' AND d4n = '6 moradores ou mais' AND nc <> '' AND d1c <> ''
        AND trunc(try_cast(d2n AS DOUBLE)) BETWEEN 1 AND 9999
    GROUP BY reply_id
)
SELECT table_id, territory,
    CASE WHEN origin IS NULL THEN 'no_descriptor'
        WHEN is_known IS NULL THEN 'unknown_territory'
        WHEN empty_selector THEN 'empty_selector' WHEN reply_id IS NULL THEN 'no_reply'
        WHEN http_status IS NULL THEN 'timeout' WHEN http_status >= 400 THEN 'bad_status'
        WHEN cells IS NULL THEN 'bad_body' ELSE 'ok' END AS outcome,
    IF(outcome = 'ok', len(cells), 0) AS cell_count,
    IF(outcome = 'ok', focus_year, NULL) AS latest_year
FROM curated_tables
LEFT JOIN descriptor_normalize USING (table_id)
LEFT JOIN request_manifest_sliced USING (table_id, territory)
LEFT JOIN (SELECT DISTINCT territory, true AS is_known FROM territories) USING (territory)
LEFT JOIN latest USING (table_id, territory)
LEFT JOIN years USING (reply_id)

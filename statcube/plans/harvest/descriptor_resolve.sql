WITH latest AS (
    SELECT * FROM descriptor_replies WHERE endpoint IN ('primary', 'fallback')
    QUALIFY row_number() OVER (
        PARTITION BY table_id, endpoint ORDER BY fetched_at DESC, reply_id DESC) = 1
), chosen AS (
    SELECT * FROM latest
    WHERE http_status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY endpoint <> 'primary') = 1
), asked AS (
    SELECT table_id, count(DISTINCT reply_id) AS attempts FROM descriptor_replies GROUP BY table_id
)
SELECT table_id, coalesce(endpoint, 'none') AS origin, reply_id, body, attempts
FROM asked LEFT JOIN chosen USING (table_id)

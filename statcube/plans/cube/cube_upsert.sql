-- uses: stream_cube_latest, values_decode
WITH stored AS (
    SELECT table_id, cell_key, coalesce(v, '') AS v, harvested_at AS moment FROM stream_cube_latest
), incoming AS (
    SELECT table_id, concat_ws('|', nc, d1c, d2c, d3c, d4c, d5c, d6c, d7c, d8c, d9c) AS cell_key,
        v, fetched_at AS moment
    FROM values_decode
    JOIN (SELECT DISTINCT reply_id, fetched_at FROM value_replies) USING (reply_id)
    QUALIFY row_number() OVER (
        PARTITION BY table_id, cell_key ORDER BY fetched_at DESC, reply_id DESC, cell_no DESC) = 1
), merged AS (
    SELECT table_id, cell_key,
        IF(i.moment IS NULL OR i.moment < s.moment, s.v, i.v) AS v,
        s.v AS previous_v,
        greatest(s.moment, i.moment) AS updated_at
    FROM stored s FULL JOIN incoming i USING (table_id, cell_key)
)
SELECT *, CASE WHEN previous_v IS NULL THEN 'inserted' WHEN v <> previous_v THEN 'updated'
    ELSE 'unchanged' END AS change_kind
FROM merged

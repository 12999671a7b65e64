-- uses: values_decode
WITH latest AS (
    SELECT reply_id, sliced, chunk_no FROM reply_elements WHERE cells IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_id, territory, sliced, chunk_no
        ORDER BY fetched_at DESC, reply_id DESC) = 1
), numbers AS (
    SELECT *, try_cast(regexp_extract(
        CASE WHEN contains(v, ',') THEN replace(replace(v, '.', ''), ',', '.') ELSE v END,
        '^[\s\v\x{85}\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x{85}\pZ]*$', 1
    ) AS DOUBLE) AS parsed
    FROM values_decode JOIN latest USING (reply_id)
)
SELECT table_id, territory, sliced, chunk_no, cell_no, reply_id, d2n, d3n, d4n, v,
    IF(isfinite(parsed), parsed, NULL) AS amount
FROM numbers

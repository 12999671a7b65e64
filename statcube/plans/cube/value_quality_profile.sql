-- uses: parsed_cells
WITH texts AS (
    SELECT table_id, amount,
        regexp_replace(coalesce(v, ''), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS shown
    FROM parsed_cells
)
SELECT table_id,
    CASE WHEN shown = '' THEN 'empty' WHEN shown IN ('...', '..', 'X', '-') THEN shown
        WHEN amount IS NOT NULL THEN 'number' ELSE 'junk' END AS value_kind,
    count(*) AS row_count, min(amount) AS min_amount, max(amount) AS max_amount
FROM texts GROUP BY ALL

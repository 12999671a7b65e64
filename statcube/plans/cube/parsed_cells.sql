-- Every cube row with its cell key, and its year and amount where they can be read.
WITH trimmed AS (
    SELECT *,
        regexp_replace(d2n, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS year_text,
        regexp_replace(
            CASE WHEN contains(v, ',') THEN replace(replace(v, '.', ''), ',', '.') ELSE v END,
            '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS amount_text
    FROM cube_cells
), numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match(year_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN trunc(try_cast(year_text AS DOUBLE)) END AS year_number,
        CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(amount_text AS DOUBLE) END AS amount_number
    FROM trimmed
)
SELECT * EXCLUDE (year_text, amount_text, year_number, amount_number),
    tabela_id AS table_id,
    array_to_string(
        [coalesce(code, '') FOR code IN [nc, d1c, d2c, d3c, d4c, d5c, d6c, d7c, d8c, d9c]], '|'
    ) AS cell_key,
    CASE WHEN year_number BETWEEN 1 AND 9999 THEN year_number::INT END AS ref_year,
    CASE WHEN isfinite(amount_number) THEN amount_number END AS amount
FROM numbers

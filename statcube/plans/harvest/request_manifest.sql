-- uses: descriptor_normalize
WITH sizes AS (
    SELECT table_id,
        IF(len(periodos) = 0, ['all'], [p.codigo FOR p IN periodos]) AS periods,
        list_product(list_prepend(greatest(len(variaveis), 1),
            [greatest(len(c.categorias), 1) FOR c IN classificacoes]))::BIGINT AS period_cells,
        period_cells * len(periods) AS table_cells,
        ceil(len(periods) / ceil(table_cells / 100000))::BIGINT AS step,
        coalesce(array_to_string(['/c' || c.id || '/all' FOR c IN classificacoes], ''), '') AS tail
    FROM descriptor_normalize
), chunks AS (
    SELECT *, unnest(range(0, len(periods), step)) AS skipped FROM sizes
), places AS (
    SELECT table_id, 'n1/1' AS territory FROM sizes
    UNION SELECT table_id, territory FROM value_replies WHERE NOT sliced
)
SELECT table_id, territory, (skipped // step)::INT AS chunk_no,
    't/' || table_id || '/' || territory || '/p/'
        || array_to_string(periods[skipped + 1:skipped + step], ',') || '/v/allxp' || tail
        AS request_path,
    table_cells,
    period_cells * least(step, len(periods) - skipped) AS estimated_cells,
    estimated_cells > 100000 AS over_target
FROM chunks JOIN places USING (table_id)

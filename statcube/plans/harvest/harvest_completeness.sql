-- uses: values_fetch, values_decode
WITH declared AS (
    SELECT table_id,
        [[p.codigo FOR p IN periodos], [v.id::VARCHAR FOR v IN variaveis]]
            || [[m.id::VARCHAR FOR m IN c.categorias] FOR c IN classificacoes] AS lists
    FROM descriptor_normalize
), per_reply AS (
    SELECT reply_id,
        count(DISTINCT [nc, d1c, d2c, d3c, d4c, d5c, d6c, d7c, d8c, d9c]) AS different,
        count(*) FILTER (len(list_filter([d2c, d3c, d4c, d5c, d6c, d7c, d8c, d9c],
            lambda code, i: len(lists[i]) > 0 AND NOT list_contains(lists[i], code))) > 0
        ) AS undeclared
    FROM values_decode JOIN declared USING (table_id) GROUP BY reply_id
)
SELECT table_id, territory, chunk_no, estimated_cells, cell_count,
    coalesce(different, 0) AS distinct_cells, coalesce(undeclared, 0) AS undeclared_cells,
    distinct_cells / estimated_cells * 100 AS coverage_pct
FROM values_fetch
JOIN request_manifest USING (table_id, territory, chunk_no)
LEFT JOIN per_reply USING (reply_id)
WHERE outcome = 'ok'

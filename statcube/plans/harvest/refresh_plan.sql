-- uses: descriptor_normalize
WITH stored AS (
    SELECT tabela_id AS table_id, 'n' || nc || '/' || d1c AS territory,
        list_distinct(list(d2c)) AS held, max(harvested_at) AS last_harvested_at
    FROM cube_cells WHERE nc <> '' AND d1c <> '' GROUP BY ALL
), behind AS (
    SELECT *, [p.codigo FOR p IN periodos] AS codes,
        list_filter(codes,
            lambda code, i: list_position(codes, code) = i AND NOT list_contains(held, code)
        ) AS new_periods
    FROM stored JOIN descriptor_normalize USING (table_id)
)
SELECT table_id, territory, new_periods,
    't/' || table_id || '/' || territory || '/p/' || array_to_string(new_periods, ',') || '/v/allxp'
        || coalesce(array_to_string(['/c' || c.id || '/all' FOR c IN classificacoes], ''), '')
        AS request_path,
    last_harvested_at
FROM behind WHERE len(new_periods) > 0

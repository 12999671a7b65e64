-- uses: parsed_cells, descriptor_normalize
WITH cells AS (
    SELECT *, [coalesce(code, '') FOR code IN [d4c, d5c, d6c, d7c, d8c, d9c]] AS codes
    FROM parsed_cells
    QUALIFY row_number() OVER (
        PARTITION BY table_id, cell_key ORDER BY harvested_at DESC, row_ord DESC) = 1
), classifications AS (
    SELECT table_id, generate_subscripts(classificacoes, 1) AS slot, unnest(classificacoes) AS c
    FROM descriptor_normalize
), categories AS (
    SELECT * FROM (
        SELECT table_id, slot, c.id AS classification_id,
            generate_subscripts(c.categorias, 1) AS pos, unnest(c.categorias) AS m
        FROM classifications)
    QUALIFY row_number() OVER (PARTITION BY table_id, slot, m.id ORDER BY pos) = 1
), variables AS (
    SELECT * FROM (
        SELECT table_id, generate_subscripts(variaveis, 1) AS pos, unnest(variaveis) AS item
        FROM descriptor_normalize)
    QUALIFY row_number() OVER (PARTITION BY table_id, item.id ORDER BY pos) = 1
), slots AS (
    SELECT table_id, cell_key, generate_subscripts(codes, 1) AS slot, unnest(codes) AS code FROM cells
), lookups AS (
    SELECT s.table_id, cell_key,
        bool_or(m IS NULL AND (code <> '' OR coalesce(n, 0) > 0)) AS failed,
        coalesce(list(
            {classification_id: classification_id, category_id: m.id, category_name: m.nome}
            ORDER BY s.slot) FILTER (m IS NOT NULL), []) AS dimensions,
        count(*) FILTER (lower(m.nome) = 'total') > 0 AS is_total
    FROM slots s
    LEFT JOIN (SELECT table_id, slot, len(c.categorias) AS n FROM classifications)
        USING (table_id, slot)
    LEFT JOIN categories k ON (k.table_id, k.slot, m.id::VARCHAR) = (s.table_id, s.slot, code)
    GROUP BY s.table_id, cell_key
), judged AS (
    SELECT cells.*, item, dimensions, is_total,
        CASE WHEN coalesce(nc, '') = '' OR coalesce(d1c, '') = '' THEN 'no_territory'
            WHEN origin IS NULL THEN 'no_descriptor'
            WHEN failed OR item IS NULL THEN 'undeclared' ELSE 'loaded' END AS outcome
    FROM cells
    JOIN lookups USING (table_id, cell_key)
    LEFT JOIN (SELECT table_id, origin FROM descriptor_normalize) USING (table_id)
    LEFT JOIN variables ON variables.table_id = cells.table_id AND item.id::VARCHAR = d3c
), facts AS (
    SELECT table_id, cell_key, 'n' || nc || '/' || d1c AS territory,
        coalesce(d2c, '') AS period_code, ref_year, item.id AS variable_id,
        item.nome AS variable_name, item.unidade_medida AS unit_name, dimensions, is_total, amount
    FROM judged WHERE outcome = 'loaded'
)
SELECT table_id, cell_key, row_ord, outcome, facts.* EXCLUDE (table_id, cell_key)
FROM judged LEFT JOIN facts USING (table_id, cell_key)

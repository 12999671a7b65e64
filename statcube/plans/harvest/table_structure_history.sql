-- uses: descriptor_versions
WITH versions AS (
    SELECT *, lag(reply_id) OVER (PARTITION BY table_id, origin ORDER BY fetched_at, reply_id)
        AS previous_id
    FROM descriptor_versions
), lists AS (
    SELECT reply_id,
        [['period', p.codigo, p.nome] FOR p IN periodos]
        || [['variable', v.id::VARCHAR, v.nome] FOR v IN variaveis]
        || [['unit', v.id::VARCHAR, v.unidade_medida] FOR v IN variaveis]
        || [['classification', c.id::VARCHAR, c.nome] FOR c IN classificacoes]
        || flatten([
            [['category', c.id || '/' || m.id, m.nome] FOR m IN c.categorias]
            FOR c IN classificacoes]) AS listed
    FROM versions
), items AS (
    SELECT reply_id, item[1] AS item_kind, item[2] AS item_code, arg_min(item[3], pos) AS name
    FROM (SELECT reply_id, unnest(listed) AS item, generate_subscripts(listed, 1) AS pos FROM lists)
    GROUP BY ALL
), old AS (
    SELECT versions.reply_id, item_kind, item_code, name AS old_name
    FROM versions JOIN items ON items.reply_id = previous_id
), changes AS (
    SELECT reply_id, item_kind, item_code, table_id, fetched_at,
        CASE WHEN old_name IS NULL THEN 'added' WHEN name IS NULL THEN 'removed' ELSE 'renamed' END
            AS change_kind,
        old_name, name AS new_name
    FROM old FULL JOIN items USING (reply_id, item_kind, item_code) JOIN versions USING (reply_id)
    WHERE previous_id IS NOT NULL AND old_name IS DISTINCT FROM name
)
SELECT changes.*, count(row_ord) FILTER (CASE item_kind
        WHEN 'classification' THEN true
        WHEN 'period' THEN d2c = item_code
        WHEN 'category' THEN split_part(item_code, '/', 2) IN (d4c, d5c, d6c, d7c, d8c, d9c)
        ELSE d3c = item_code END) AS stored_rows
FROM changes LEFT JOIN cube_cells ON tabela_id = table_id
GROUP BY ALL

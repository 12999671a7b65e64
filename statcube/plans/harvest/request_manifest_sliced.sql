-- uses: descriptor_normalize
WITH matched AS (
    SELECT table_id, territory, periodos,
        [
            {id: c.id, own: [f FOR f IN filters IF f.classification_id = c.id][1]}
            FOR c IN classificacoes
        ] AS wanted
    FROM curated_tables JOIN descriptor_normalize USING (table_id)
), parts AS (
    SELECT *,
        [
            '/c' || w.id || '/'
                || IF(w.own IS NULL, 'all', coalesce(array_to_string(w.own.category_ids, ','), ''))
            FOR w IN wanted
        ] AS selectors
    FROM matched
)
SELECT table_id, territory,
    't/' || table_id || '/' || territory || '/p/'
        || IF(len(periodos) = 0, 'all', array_to_string([p.codigo FOR p IN periodos], ','))
        || '/v/allxp' || coalesce(array_to_string(selectors, ''), '') AS request_path,
    len([s FOR s IN selectors IF ends_with(s, '/')]) > 0 AS empty_selector
FROM parts

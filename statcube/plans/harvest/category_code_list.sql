-- uses: descriptor_normalize
WITH listings AS (
    SELECT table_id, c.id AS classification_id, c.nome AS classification_name,
        m.id AS category_id, m.nome AS category_name
    FROM (SELECT table_id, c, unnest(c.categorias) AS m
        FROM (SELECT table_id, unnest(classificacoes) AS c FROM descriptor_normalize))
), votes AS (
    SELECT *,
        count(DISTINCT table_id) OVER (
            PARTITION BY classification_id, category_id, classification_name) AS outer_votes,
        count(DISTINCT table_id) OVER (
            PARTITION BY classification_id, category_id, category_name) AS inner_votes
    FROM listings
)
SELECT classification_id, category_id,
    first(v.classification_name ORDER BY outer_votes DESC, v.classification_name)
        AS classification_name,
    first(v.category_name ORDER BY inner_votes DESC, v.category_name) AS category_name,
    count(DISTINCT v.category_name) AS name_count,
    count(DISTINCT table_id) AS table_count
FROM votes v GROUP BY classification_id, category_id

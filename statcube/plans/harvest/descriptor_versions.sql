-- Every distinct usable descriptor, superseded or not, in the one layout.
WITH usable AS (
    SELECT DISTINCT reply_id, fetched_at, table_id, endpoint AS origin, body FROM descriptor_replies
    WHERE endpoint IN ('primary', 'fallback') AND http_status < 400
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), lists AS (
    SELECT *, origin = 'primary' AS is_primary,
        [
            {
                codigo: p ->> 'Codigo',
                nome: coalesce(p ->> 'Nome', ''),
                data_liberacao: coalesce(p ->> 'DataLiberacao', '')
            }
            FOR p IN IF(is_primary,
                json_extract(body, '$.Periodos[*]'), json_extract(body, '$.Periodos.Periodos[*]'))
            IF json_type(p, 'Codigo') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        ] AS periodos,
        [p.codigo FOR p IN periodos] AS codes
    FROM usable
)
SELECT reply_id, fetched_at, table_id, origin,
    coalesce(body ->> 'Nome', '') AS nome,
    coalesce(body ->> IF(is_primary, '$.Assunto', '$.Pesquisa.Nome'), '') AS assunto,
    coalesce(body ->> IF(is_primary, '$.Pesquisa', '$.Pesquisa.Nome'), '') AS pesquisa,
    coalesce(IF(is_primary, body ->> 'PeriodoDisponibilidade',
        list_min(codes) || ' a ' || list_max(codes)), '') AS periodo_disponibilidade,
    [
        {
            id: (v ->> 'Id')::BIGINT,
            nome: coalesce(v ->> 'Nome', ''),
            unidade_medida: coalesce(IF(is_primary, v ->> 'UnidadeMedida', coalesce(
                v ->> '$.UnidadeDeMedida[0].Unidade', v ->> '$.UnidadeDeMedida.Nome')), '')
        }
        FOR v IN json_extract(body, '$.Variaveis[*]') IF json_type(v, 'Id') LIKE '%BIGINT'
    ] AS variaveis,
    [
        {
            id: (c ->> 'Id')::BIGINT,
            nome: coalesce(c ->> 'Nome', ''),
            categorias: [
                {id: (m ->> 'Id')::BIGINT, nome: coalesce(m ->> 'Nome', '')}
                FOR m IN json_extract(c, '$.Categorias[*]') IF json_type(m, 'Id') LIKE '%BIGINT'
            ]
        }
        FOR c IN json_extract(body, '$.Classificacoes[*]') IF json_type(c, 'Id') LIKE '%BIGINT'
    ] AS classificacoes,
    periodos
FROM lists

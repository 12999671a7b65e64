-- uses: parsed_cells
WITH grains AS (SELECT *, unnest([0, 1, 2, 3]) AS grain FROM parsed_cells)
SELECT grain,
    IF(grain >= 1, coalesce(g.pesquisa, ''), '*') AS pesquisa,
    IF(grain >= 2, coalesce(g.assunto, ''), '*') AS assunto,
    IF(grain >= 3, coalesce(g.nc, ''), '*') AS nc,
    count(*) AS row_count,
    count(amount) AS numeric_rows,
    count(DISTINCT table_id) AS table_count,
    count(DISTINCT [coalesce(g.nc, ''), coalesce(d1c, '')]) AS territory_count,
    min(ref_year) AS first_year,
    max(ref_year) AS latest_year
FROM grains g GROUP BY 1, 2, 3, 4

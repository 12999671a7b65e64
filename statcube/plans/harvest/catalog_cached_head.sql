-- uses: catalog_refresh
SELECT row_number() OVER (ORDER BY table_id)::INT AS pos, *, count(*) OVER () AS catalog_size
FROM catalog_refresh
QUALIFY pos <= 10

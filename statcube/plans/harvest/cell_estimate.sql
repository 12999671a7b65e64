-- uses: request_manifest
SELECT DISTINCT table_id, periodo_disponibilidade, greatest(len(periodos), 1)::INT AS period_count,
    table_cells
FROM descriptor_normalize JOIN request_manifest USING (table_id)

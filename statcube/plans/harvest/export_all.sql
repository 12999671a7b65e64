-- uses: export_failure_log, values_decode
WITH kept AS (
    SELECT reply_id, territory, chunk_no, table_id AS tabela_id, table_name AS tabela_nome,
        assunto, pesquisa, periodo_disponibilidade, 'Serviço de tabelas' AS fonte
    FROM requested_series
    JOIN values_fetch USING (table_id, territory)
    JOIN descriptor_normalize USING (table_id)
    ANTI JOIN export_failure_log USING (table_id, territory)
)
SELECT kept.territory, chunk_no, cell_no, kept.* EXCLUDE (reply_id, territory, chunk_no),
    cells.* EXCLUDE (reply_id, cell_no, table_id, territory)
FROM kept JOIN values_decode cells ON cells.reply_id = kept.reply_id

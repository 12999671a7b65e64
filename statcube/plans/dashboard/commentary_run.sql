-- uses: indicator_snapshot, commentary_markdown
WITH latest AS (
    SELECT selection_id, arg_max(reply_id, (received_at, reply_id)) AS reply_id
    FROM commentary_replies GROUP BY selection_id
), asked AS (
    SELECT DISTINCT selection_id, first_year IS NOT NULL AS has_data,
        IF(has_data, latest.reply_id, NULL) AS reply_id
    FROM selections
    LEFT JOIN indicator_snapshot USING (table_id, territory, ref_year)
    LEFT JOIN latest USING (selection_id)
    WHERE n_clicks > 0
)
SELECT asked.selection_id, IF(has_data, coalesce(verdict, 'no_reply'), 'no_data') AS outcome,
    reply_id, markdown
FROM asked
LEFT JOIN commentary_validate USING (reply_id)
LEFT JOIN commentary_markdown USING (reply_id)

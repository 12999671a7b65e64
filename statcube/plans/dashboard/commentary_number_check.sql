-- uses: commentary_run, selected_observations
WITH sent AS (
    SELECT selection_id,
        unnest([share_pct, change_pct, share_inside_five_plus, ratio_vs_five]) AS amount
    FROM selections JOIN indicator_snapshot USING (table_id, territory, ref_year)
    UNION ALL
    SELECT selection_id, amount FROM selected_observations
    WHERE in_range AND listed AND kind = 'share' AND metric IS DISTINCT FROM 'count'
), texts AS (
    SELECT selection_id,
        list(coalesce(replace(format('{:.1f}%', abs(amount)), '.', ','), '')) AS supported
    FROM sent GROUP BY selection_id
), checked AS (
    SELECT selection_id, reply_id, regexp_extract_all(markdown, '[0-9.,]+%') AS figures,
        [figure FOR figure IN figures IF NOT list_contains(supported, figure)] AS unsupported
    FROM commentary_run JOIN texts USING (selection_id)
    WHERE outcome = 'ok'
)
SELECT selection_id, reply_id, len(figures)::INT AS figure_count, unsupported,
    len(unsupported) = 0 AS grounded
FROM checked

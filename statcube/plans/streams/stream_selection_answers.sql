-- uses: dashboard_views
SELECT selection_id, selected_at, outcome, cards, trend
FROM dashboard_views
JOIN (SELECT DISTINCT selection_id, selected_at FROM selections) USING (selection_id)

-- Stored boards must answer exactly as the cube does.
-- uses: dashboard_views
SELECT * FROM dashboard_views

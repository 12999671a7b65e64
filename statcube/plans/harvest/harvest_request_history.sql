-- uses: judged_fetches
SELECT stage, request, table_id, count(*) AS attempts, count(error_kind) AS failures,
    min(fetched_at) FILTER (error_kind IS NOT NULL) AS first_failed_at,
    max(fetched_at) AS last_fetched_at,
    arg_max_null(error_kind, (fetched_at, fetch_id)) AS standing_error
FROM judged_fetches GROUP BY ALL HAVING failures > 0

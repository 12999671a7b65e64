-- uses: reply_elements
SELECT date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS replies,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status >= 400) AS refusals,
    count(*) FILTER (http_status < 400 AND cells IS NULL) AS bad_bodies,
    coalesce(sum(len(cells)), 0)::BIGINT AS cell_count,
    avg(elapsed_ms) AS mean_elapsed_ms,
    max(elapsed_ms) AS max_elapsed_ms
FROM reply_elements GROUP BY hour_start

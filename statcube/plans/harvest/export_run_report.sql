-- uses: series_outcomes
SELECT territory, count(*) AS tables_requested,
    count(*) FILTER (s.outcome = 'exported') AS tables_exported,
    count(*) FILTER (s.outcome = 'failed') AS errors,
    sum(cell_count)::BIGINT AS cells_exported,
    IF(errors = 0, 'ok', 'errors') AS outcome
FROM series_outcomes s GROUP BY territory

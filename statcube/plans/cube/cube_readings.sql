-- The parsed rows that have a territory and a year, repeats included.
-- uses: parsed_cells
SELECT *,
    'n' || nc || '/' || d1c AS territory,
    coalesce(d3n, '') AS measure_name,
    coalesce(d4n, '') AS category
FROM parsed_cells
WHERE ref_year IS NOT NULL AND nc <> '' AND d1c <> ''

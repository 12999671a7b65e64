-- uses: cube_observations
SELECT table_id, territory, ref_year, category, amount
FROM cube_observations
WHERE measure_name = 'Domicílios'

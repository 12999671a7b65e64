-- uses: focus_years, measure_pairs
SELECT table_id, territory,
    row_number() OVER (
        PARTITION BY table_id, territory ORDER BY count_amount DESC NULLS LAST, category
    )::INT AS pos,
    ref_year AS latest_year, category, count_amount, share_amount
FROM focus_years JOIN measure_pairs USING (table_id, territory, ref_year)
WHERE category <> 'Total'

-- uses: household_counts, household_shares
SELECT table_id, territory, ref_year, category,
    c.amount AS count_amount, s.amount AS share_amount, s.table_id IS NOT NULL AS has_share
FROM household_counts c
LEFT JOIN household_shares s USING (table_id, territory, ref_year, category)

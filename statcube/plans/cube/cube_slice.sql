-- uses: household_counts, household_shares
SELECT 'default_view' AS slice_name, * FROM household_counts
WHERE ref_year BETWEEN 2016 AND 2025
    AND category IN ('3 moradores', '4 moradores', '5 moradores', '6 moradores ou mais')
UNION ALL
SELECT 'focus_shares', * FROM household_shares WHERE category = '6 moradores ou mais'
UNION ALL
SELECT 'members_2023', * FROM household_counts WHERE ref_year = 2023 AND category <> 'Total'

-- The indicators in their publication formats.
-- uses: indicator_snapshot
SELECT table_id, territory, ref_year, first_year,
    replace(format('{:,.0f}', IF(six_plus = 0, 0, six_plus)), ',', '.') AS six_plus,
    IF(change_abs < 0, '-', '+') || replace(format('{:,.0f}', abs(change_abs)), ',', '.')
        AS change_abs,
    IF(gap_vs_five < 0, '-', '+') || replace(format('{:,.0f}', abs(gap_vs_five)), ',', '.')
        AS gap_vs_five,
    replace(format('{:.1f}%', IF(share_pct = 0, 0, share_pct)), '.', ',') AS share_pct,
    replace(format('{:.1f}%', IF(change_pct = 0, 0, change_pct)), '.', ',') AS change_pct,
    replace(format('{:.1f}%', IF(share_inside_five_plus = 0, 0, share_inside_five_plus)), '.', ',')
        AS share_inside_five_plus
FROM indicator_snapshot

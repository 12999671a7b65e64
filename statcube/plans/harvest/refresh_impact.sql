-- uses: indicator_snapshot, refreshed_cube
-- reruns: indicator_snapshot with refreshed_cube for cube_cells as refreshed_snapshot
WITH years AS (
    SELECT table_id, territory, ref_year, was, now,
        was.first_year IS NULL AS is_added, now.first_year IS NULL AS is_withdrawn
    FROM indicator_snapshot was FULL JOIN refreshed_snapshot now USING (table_id, territory, ref_year)
), compared AS (
    SELECT * EXCLUDE (was, now),
        (to_json(was) ->> indicator)::DOUBLE AS old_value,
        (to_json(now) ->> indicator)::DOUBLE AS new_value,
        (old_value IS NULL) <> (new_value IS NULL) OR coalesce(abs(old_value - new_value), 0) > 1e-6
            AS differs
    FROM years, unnest([
        'total', 'six_plus', 'five', 'share_pct', 'change_abs', 'change_pct',
        'share_inside_five_plus', 'gap_vs_five', 'ratio_vs_five']) AS names(indicator)
)
SELECT table_id, territory, ref_year, indicator,
    CASE WHEN is_added THEN 'added' WHEN is_withdrawn THEN 'withdrawn'
        WHEN indicator IN ('change_abs', 'change_pct') AND NOT bool_or(
            differs AND indicator = 'six_plus') OVER (PARTITION BY table_id, territory, ref_year)
            THEN 'rebased'
        ELSE 'revised' END AS change_kind,
    old_value, new_value, coalesce((old_value < 0) <> (new_value < 0), false) AS sign_flipped
FROM compared
QUALIFY differs

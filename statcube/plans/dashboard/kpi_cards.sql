-- uses: indicator_texts
WITH cards AS (
    SELECT table_id, territory, ref_year,
        unnest([1, 2, 3, 4, 5, 6]) AS pos,
        unnest([
            'Domicílios com 6+ moradores (' || ref_year || ', mil)',
            'Participação no total de domicílios',
            'Variação absoluta desde ' || first_year || ' (mil)',
            'Variação percentual desde ' || first_year,
            'Peso dos domicílios 6+ entre os domicílios 5+',
            'Diferença frente aos domicílios com 5 moradores'
        ]) AS card_label,
        unnest([six_plus, share_pct, change_abs, change_pct, share_inside_five_plus, gap_vs_five])
            AS shown
    FROM indicator_texts
)
SELECT *, contains(card_label, '6+') AS emphasised FROM cards

-- uses: indicator_texts
SELECT table_id, territory, ref_year,
    unnest([1, 2, 3, 4]) AS pos,
    unnest([
        'Em ' || ref_year || ', ' || coalesce(territory_name, territory) || ' registrou '
            || six_plus || ' mil domicílios com 6 ou mais moradores.',
        'Esse grupo representa ' || share_pct || ' do total de domicílios, ou ' || share_pct
            || ' a cada 100 domicílios.',
        'Desde ' || first_year || ', esse contingente '
            || IF(change_abs[1] = '+', 'cresceu ', 'caiu ') || change_abs
            || ' mil, equivalente a ' || change_pct || '.',
        'No ano selecionado, os domicílios 6+ estão ' || IF(gap_vs_five[1] = '+', 'acima', 'abaixo')
            || ' dos domicílios com 5 moradores em ' || gap_vs_five || ' mil.'
    ]) AS sentence
FROM indicator_texts LEFT JOIN territories USING (territory)

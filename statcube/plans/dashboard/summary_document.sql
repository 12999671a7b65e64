-- uses: latest_comparison, distribution_ranked
WITH trends AS (
    SELECT table_id, territory,
        list({ano: ref_year, domicilios_mil: count_amount, participacao_pct: share_amount}
            ORDER BY ref_year) AS trend
    FROM measure_pairs WHERE category = '6 moradores ou mais' GROUP BY ALL
), comparisons AS (
    SELECT table_id, territory, latest_year,
        list({categoria: category, valor: amount} ORDER BY pos) AS comparison,
        max(amount) FILTER (pos = 1) AS five,
        max(amount) FILTER (pos = 2) AS six
    FROM latest_comparison GROUP BY ALL
), distributions AS (
    SELECT table_id, territory,
        list({categoria: category, domicilios_mil: count_amount, participacao_pct: share_amount}
            ORDER BY pos) AS distribution
    FROM distribution_ranked GROUP BY ALL
)
SELECT table_id, territory, coalesce(territory_name, territory) AS territory_name,
    'Serviço de tabelas' AS source, latest_year,
    'Domicílios com 6 moradores ou mais' AS focus,
    {
        large_households_mil: six,
        large_households_share_pct: trend[-1].participacao_pct,
        change_since_first_year_mil: six - trend[1].domicilios_mil,
        change_since_first_year_pct:
            printf('%.1f', (six / nullif(trend[1].domicilios_mil, 0) - 1) * 100)::DOUBLE,
        ratio_vs_five_pct: printf('%.1f', six / nullif(five, 0) * 100)::DOUBLE,
        share_inside_five_plus_pct: printf('%.1f', six / nullif(five + six, 0) * 100)::DOUBLE,
        gap_vs_five_mil: six - five
    } AS cards,
    trend AS trend_large_households,
    comparison AS comparison_latest,
    distribution AS category_distribution_latest
FROM trends
JOIN comparisons USING (table_id, territory)
JOIN distributions USING (table_id, territory)
LEFT JOIN territories USING (territory)

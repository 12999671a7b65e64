-- The views that depend only on a series and a year, as lists.
-- uses: kpi_cards, narrative_sentences, detail_table
WITH cards AS (
    SELECT table_id, territory, ref_year,
        list(struct_pack(card_label, shown) ORDER BY pos) AS cards
    FROM kpi_cards GROUP BY ALL
), stories AS (
    SELECT table_id, territory, ref_year, list(sentence ORDER BY pos) AS story
    FROM narrative_sentences GROUP BY ALL
), details AS (
    SELECT table_id, territory, ref_year,
        list(struct_pack(category, count_text, share_text, note) ORDER BY pos) AS detail
    FROM detail_table GROUP BY ALL
)
SELECT * FROM cards
JOIN stories USING (table_id, territory, ref_year)
LEFT JOIN details USING (table_id, territory, ref_year)

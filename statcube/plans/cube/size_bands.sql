-- The household sizes in display order.
SELECT * FROM (VALUES
    (1, '1 morador'), (2, '2 moradores'), (3, '3 moradores'),
    (4, '4 moradores'), (5, '5 moradores'), (6, '6 moradores ou mais')
) AS bands (band, category)

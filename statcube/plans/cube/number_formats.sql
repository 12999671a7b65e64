-- uses: cube_observations
SELECT row_ord, amount,
    replace(format('{:,.0f}', IF(amount = 0, 0, amount)), ',', '.') AS whole_text,
    IF(amount >= 0, '+', '') || whole_text AS signed_text,
    replace(format('{:.1f}', IF(amount = 0, 0, amount)), '.', ',') AS decimal_text,
    decimal_text || '%' AS percent_text
FROM cube_observations

-- uses: commentary_validate
SELECT reply_id, selection_id,
    concat_ws(chr(10) || chr(10),
        '### ' || title,
        summary,
        array_to_string(['- ' || bullet FOR bullet IN bullets], chr(10)),
        '**Cautela:** ' || caution) AS markdown
FROM commentary_validate
WHERE verdict = 'ok'

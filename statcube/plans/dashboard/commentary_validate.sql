WITH documents AS (
    SELECT DISTINCT reply_id, selection_id, http_status,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM commentary_replies
), judged AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'no_answer'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN list_sort(json_keys(doc)) <> ['bullets', 'caution', 'summary', 'title']
            THEN 'wrong_fields'
        WHEN json_type(doc, '$.bullets') <> 'ARRAY' OR list_distinct(
            json_type(doc, ['$.title', '$.summary', '$.caution']) || json_type(doc, '$.bullets[*]')
        ) <> ['VARCHAR'] THEN 'wrong_types'
        WHEN json_array_length(doc, '$.bullets') NOT BETWEEN 3 AND 5 THEN 'bullet_count'
        ELSE 'ok'
    END AS verdict
    FROM documents
)
SELECT reply_id, selection_id, verdict,
    IF(verdict = 'ok', doc ->> '$.title', NULL) AS title,
    IF(verdict = 'ok', doc ->> '$.summary', NULL) AS summary,
    IF(verdict = 'ok', doc ->> '$.bullets[*]', NULL) AS bullets,
    IF(verdict = 'ok', doc ->> '$.caution', NULL) AS caution
FROM judged

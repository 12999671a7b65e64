SELECT s.selection_id,
    count(DISTINCT r.reply_id) AS timely_replies,
    first(r.reply_id ORDER BY received_at, r.reply_id) AS reply_id,
    min(epoch_us(received_at) - epoch_us(selected_at)) // 1000 AS wait_ms
FROM selections s
LEFT JOIN commentary_replies r ON r.selection_id = s.selection_id AND http_status < 400
    AND received_at BETWEEN selected_at AND selected_at + INTERVAL 10 MINUTE
WHERE n_clicks > 0
GROUP BY s.selection_id

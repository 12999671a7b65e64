-- uses: descriptor_resolve, descriptor_versions
SELECT * EXCLUDE (reply_id, fetched_at)
FROM descriptor_versions SEMI JOIN descriptor_resolve USING (reply_id)

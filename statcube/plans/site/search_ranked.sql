-- By brute force: every query against every substring of about its length.
WITH searches AS (
    SELECT DISTINCT request_id, site_id, replace(lower(query_text), 'ς', 'σ') AS needle
    FROM site_requests WHERE kind = 'search' AND length(query_text) >= 2
), needles AS (
    SELECT DISTINCT site_id, needle, length(needle) AS n, length(needle) // 10 AS edits,
        array_to_string(list_distinct(string_split(needle, '')), '') AS letters
    FROM searches
), fields AS (
    SELECT site_id, entry_id, href, unnest([1, 2, 3]) AS field, unnest([20, 20, 10]) AS weight,
        replace(lower(unnest([title, section_title, entry_text])), 'ς', 'σ') AS content
    FROM search_entries
), pairs AS (
    -- DuckDB's edit distance counts bytes, so each letter of the needle first becomes one byte.
    SELECT *,
        array_to_string([chr(1 + instr(letters, c)::INT) FOR c IN string_split(needle, '')], '')
            AS pattern,
        CASE WHEN edits > 0 THEN array_to_string(
            [chr(1 + instr(letters, c)::INT) FOR c IN string_split(content, '')], '') END AS plain
    FROM needles JOIN fields USING (site_id)
), windows AS (
    SELECT * EXCLUDE (content, plain, letters), unnest(
        [plain[i:i + n + edits - 1] FOR i IN range(1, length(plain) - n + edits + 2)]) AS stretch
    FROM pairs WHERE edits > 0
), matches AS (
    SELECT site_id, needle, entry_id, href, field, weight FROM pairs WHERE contains(content, needle)
    UNION
    SELECT site_id, needle, entry_id, href, field, weight
    FROM (SELECT *, unnest(range(n - edits, n + edits + 1)) AS width FROM windows)
    WHERE levenshtein(left(stretch, width), pattern) <= edits
), scores AS (
    SELECT site_id, needle, entry_id, href, sum(weight)::INT AS score FROM matches GROUP BY ALL
)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, href, entry_id)::INT AS hit_pos,
    entry_id, href, score
FROM searches JOIN scores USING (site_id, needle)
QUALIFY hit_pos <= 50

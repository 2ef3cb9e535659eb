WITH RECURSIVE phrases AS (
    SELECT string_split(slug(term), '-') AS phrase, first(skill_id ORDER BY is_preferred DESC, skill_id) AS skill_id
    FROM served_terms WHERE slug(term) <> '' GROUP BY ALL
), places AS (
    SELECT mention_id, words, unnest(range(len(words))) AS token_start
    FROM (SELECT DISTINCT mention_id, string_split(slug(raw_text), '-') AS words FROM skill_mentions)
), longest AS (
    SELECT DISTINCT ON (mention_id, token_start) mention_id, token_start, len(phrase) AS token_count, skill_id
    FROM places JOIN phrases ON phrase[1] = words[token_start + 1]
    WHERE words[token_start + 1:token_start + len(phrase)] = phrase
    ORDER BY token_count DESC
), taken AS (
    (SELECT DISTINCT ON (mention_id) * FROM longest ORDER BY token_start)
    UNION ALL
    SELECT l.*
    FROM taken t JOIN longest l ON l.mention_id = t.mention_id AND l.token_start >= t.token_start + t.token_count
    QUALIFY l.token_start = min(l.token_start) OVER (PARTITION BY l.mention_id)
)
SELECT mention_id, token_start::INTEGER AS token_start, token_count::INTEGER AS token_count, skill_id
FROM taken

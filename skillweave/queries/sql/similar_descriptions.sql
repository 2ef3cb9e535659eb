WITH words AS (
    SELECT source_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT source_id, string_split(slug(description), '-') AS words FROM current_feed_snapshot)
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY source_id) AS size
    FROM (
        SELECT DISTINCT source_id, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS run
        FROM words WINDOW text AS (PARTITION BY source_id ORDER BY place)
    )
    WHERE run IS NOT NULL
)
SELECT a.source_id AS source_a_id, b.source_id AS source_b_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM runs a
JOIN runs b ON a.run = b.run AND a.source_id < b.source_id
GROUP BY a.source_id, b.source_id, a.size, b.size
HAVING similarity >= 0.7

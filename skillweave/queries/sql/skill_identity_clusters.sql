WITH RECURSIVE skills AS (
    SELECT skill_id FROM dim_skills WHERE skill_id <> ''
), pairs AS (
    SELECT *
    FROM (
        SELECT from_skill_id AS one, to_skill_id AS other FROM dim_skill_redirects
        UNION
        SELECT a.skill_id, b.skill_id
        FROM dim_skill_synonyms a JOIN dim_skill_synonyms b ON fold(a.synonym) = fold(b.synonym)
        WHERE a.is_preferred AND fold(a.synonym) <> ''
    )
    WHERE one IN (FROM skills) AND other IN (FROM skills)
), reached(skill_id, one) AS (
    SELECT skill_id, skill_id FROM skills
    UNION SELECT skill_id, other FROM reached JOIN (FROM pairs UNION SELECT other, one FROM pairs) USING (one)
)
SELECT skill_id, min(one) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY skill_id

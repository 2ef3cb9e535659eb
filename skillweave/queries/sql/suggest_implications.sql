WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY skill_id) AS holders FROM profile_skills
), pairs AS (
    SELECT a.skill_id AS from_skill_id, b.skill_id AS to_skill_id, count(*) AS both_count,
           a.holders AS from_count, b.holders AS to_count
    FROM held a JOIN held b USING (tenant_id, profile_id)
    WHERE a.skill_id <> b.skill_id
    GROUP BY ALL
)
SELECT *, both_count / from_count AS confidence,
       confidence / (to_count / (SELECT count(DISTINCT (tenant_id, profile_id)) FROM held)) AS lift
FROM pairs
ANTI JOIN bridge_skill_implies USING (from_skill_id, to_skill_id)
WHERE both_count >= 10 AND 5 * both_count >= 3 * from_count

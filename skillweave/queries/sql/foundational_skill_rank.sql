WITH RECURSIVE skills AS (
    SELECT skill_id, count(*) OVER () AS n FROM dim_skills WHERE skill_id IS NOT NULL
), shares AS (
    SELECT *, strength / sum(strength) OVER (PARTITION BY from_skill_id) AS share FROM live_edges
), scores(iteration, skill_id, n, score) AS (
    SELECT 0, skill_id, n, 1 / n FROM skills
    UNION ALL
    SELECT iteration + 1, skill_id, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + coalesce(dangling, 0) / n)
    FROM scores
    LEFT JOIN (
        SELECT to_skill_id AS skill_id, sum(score * share) AS inflow
        FROM scores JOIN shares ON from_skill_id = skill_id GROUP BY to_skill_id
    ) USING (skill_id),
    (SELECT sum(score) AS dangling FROM scores ANTI JOIN shares ON from_skill_id = scores.skill_id)
    WHERE iteration < 20
)
SELECT skill_id, score, (SELECT count(*) FROM live_edges WHERE to_skill_id = skill_id) AS implied_by
FROM scores
WHERE iteration = 20

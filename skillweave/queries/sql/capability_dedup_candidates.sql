WITH sets AS (
    SELECT capability_id AS id, name, lifecycle_state AS state, count(*) AS size, list(skill_id) AS skills
    FROM dim_capabilities JOIN bridge_capability_skills USING (capability_id)
    GROUP BY ALL
), pairs AS (
    SELECT a, b, len(list_intersect(a.skills, b.skills)) AS shared, a.size + b.size - shared AS combined
    FROM sets a JOIN sets b ON a.id < b.id
)
SELECT a.id AS cap_a_id, a.name AS cap_a_name, a.size AS cap_a_skills, a.state AS cap_a_state,
       b.id AS cap_b_id, b.name AS cap_b_name, b.size AS cap_b_skills, b.state AS cap_b_state, shared AS shared_skills,
       ((2000 * shared + combined) // (2 * combined) * 0.001)::DECIMAL(4, 3) AS jaccard_similarity
FROM pairs
WHERE jaccard_similarity >= 0.3

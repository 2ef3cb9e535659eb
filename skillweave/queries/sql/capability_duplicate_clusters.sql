WITH RECURSIVE edges AS (
    SELECT cap_a_id AS id, cap_a_skills AS size, cap_a_state AS state, cap_b_id AS other
    FROM capability_dedup_candidates
    UNION ALL SELECT cap_b_id, cap_b_skills, cap_b_state, cap_a_id FROM capability_dedup_candidates
), reached(capability_id, skill_count, id) AS (
    SELECT id, size, id FROM edges
    UNION SELECT capability_id, skill_count, other FROM reached JOIN edges USING (id)
)
SELECT capability_id, min(id) AS cluster_id, count(DISTINCT id) AS cluster_size, skill_count,
       first(id ORDER BY list_position(['published', 'draft'], state), size DESC, id) AS survivor_id
FROM reached
JOIN edges USING (id)
GROUP BY ALL

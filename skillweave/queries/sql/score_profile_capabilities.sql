WITH links AS (
    SELECT capability_id, skill_id, weight, count(*) OVER whole AS linked_skills, sum(weight) OVER whole AS total
    FROM bridge_capability_skills JOIN dim_capabilities USING (capability_id)
    WHERE lifecycle_state = 'published' AND skill_id IS NOT NULL AND weight > 0 AND weight <= 1
    WINDOW whole AS (PARTITION BY capability_id)
), hidden AS (
    SELECT tenant_id, entity_id AS capability_id
    FROM effective_overrides WHERE kind = 'capability' AND visibility_state = 'hidden'
)
SELECT tenant_id, profile_id, capability_id, count(*) AS matched_skills, linked_skills,
       sum(weight * confidence) / min(total) AS score
FROM expand_profile_skills
JOIN links USING (skill_id)
ANTI JOIN hidden USING (tenant_id, capability_id)
GROUP BY ALL
HAVING matched_skills >= 3

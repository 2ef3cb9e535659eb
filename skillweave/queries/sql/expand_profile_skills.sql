SELECT tenant_id, profile_id, skill_id, true AS is_stated, 1::DOUBLE AS confidence, 0 AS hops FROM profile_skills
UNION ALL
SELECT *
FROM (
    SELECT tenant_id, profile_id, to_skill_id AS skill_id, false, max(confidence), min(hops)
    FROM profile_skills JOIN implied_skill_closure ON from_skill_id = skill_id
    GROUP BY tenant_id, profile_id, to_skill_id
)
ANTI JOIN profile_skills USING (tenant_id, profile_id, skill_id)
ANTI JOIN hidden_skills USING (tenant_id, skill_id)

-- Each capability with its skills, or once with a null skill if it has none.
SELECT capability_id, group_name, lifecycle_state, skill_id
FROM dim_capabilities
LEFT JOIN (FROM bridge_capability_skills WHERE skill_id IS NOT NULL) USING (capability_id)
WHERE capability_id IS NOT NULL

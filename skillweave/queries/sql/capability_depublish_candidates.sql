SELECT capability_id, name, group_name, lifecycle_state, source
FROM dim_capabilities
ANTI JOIN bridge_capability_skills USING (capability_id)
LEFT JOIN dim_capability_sources USING (capability_id)

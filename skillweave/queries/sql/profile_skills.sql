SELECT tenant_id, profile_id, skill_id, count(*) AS mention_count,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM resolved_mentions
ANTI JOIN hidden_skills USING (tenant_id, skill_id)
WHERE skill_id IS NOT NULL
GROUP BY ALL

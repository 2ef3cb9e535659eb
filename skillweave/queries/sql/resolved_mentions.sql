SELECT m.*, coalesce(skill_count, 0) AS candidate_count, chosen_skill_id AS matched_skill_id,
       coalesce(final_skill_id, chosen_skill_id) AS skill_id
FROM (SELECT DISTINCT * REPLACE (fold(tenant_id) AS tenant_id), fold(raw_text) AS term FROM skill_mentions) m
LEFT JOIN term_meanings USING (term)
LEFT JOIN resolve_redirect_chains ON from_skill_id = chosen_skill_id AND status = 'resolved'

SELECT skill_id, name, skill_type,
       ARRAY(SELECT synonym FROM dim_skill_synonyms t
             WHERE t.skill_id = s.skill_id AND synonym IS NOT NULL ORDER BY 1) AS synonyms,
       ARRAY(SELECT DISTINCT to_skill_id FROM bridge_skill_implies t
             WHERE from_skill_id = s.skill_id AND to_skill_id <> from_skill_id AND t.lifecycle_state = 'published'
             ORDER BY 1) AS implied_skill_ids,
       ARRAY(SELECT {'capability_id': capability_id, 'weight': weight}
             FROM bridge_capability_skills t JOIN dim_capabilities c USING (capability_id)
             WHERE t.skill_id = s.skill_id AND c.lifecycle_state = 'published' ORDER BY 1) AS capabilities,
       ARRAY(SELECT source FROM dim_skill_sources t
             WHERE t.skill_id = s.skill_id AND source IS NOT NULL ORDER BY 1) AS sources
FROM served_skills s

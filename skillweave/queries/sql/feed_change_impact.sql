SELECT source_id, skill_id, change_type,
       EXISTS (FROM dim_skills t WHERE t.skill_id = p.skill_id) AS still_in_catalogue,
       (SELECT count(*) FROM cleaned_synonyms t WHERE t.skill_id = p.skill_id) AS synonym_rows,
       (SELECT count(*) FROM curated_capability_skills t WHERE t.skill_id = p.skill_id) AS link_rows,
       (SELECT count(*) FROM curated_implications WHERE p.skill_id IN (from_skill_id, to_skill_id)) AS implication_rows,
       (SELECT count(*) FROM dim_skill_redirects WHERE to_skill_id = p.skill_id) AS redirect_rows,
       (SELECT count(*) FROM tenant_skill_visibility t WHERE t.skill_id = p.skill_id) AS override_rows
FROM feed_version_diff
JOIN previous_feed_snapshot p USING (source_id)
WHERE change_type IN ('removed', 'renamed')

SELECT skill_id, name, lifecycle_state,
       (SELECT count(*) FROM bridge_capability_skills links WHERE links.skill_id = s.skill_id) AS link_count
FROM served_skills s
WHERE skill_id NOT IN (
    SELECT skill_id
    FROM (SELECT skill_id, term, slug(term) AS phrase FROM served_terms)
    JOIN (SELECT DISTINCT fold(raw_text) AS typed, '-' || slug(raw_text) || '-' AS words FROM skill_mentions)
      ON typed = term OR (phrase <> '' AND contains(words, '-' || phrase || '-'))
)
  AND NOT EXISTS (FROM live_edges WHERE to_skill_id = s.skill_id)
  AND NOT EXISTS (FROM dim_skill_redirects WHERE to_skill_id = s.skill_id)

-- The names of the inputs sort in the order of their priority.
SELECT input, skill_id, name, description, skill_type, lifecycle_state, created_at, updated_at
FROM (
    SELECT 'curated' AS input, * FROM curated_skills
    UNION ALL BY NAME SELECT 'feed' AS input, * FROM current_feed_skills
    UNION ALL BY NAME SELECT 'ontology' AS input, * FROM ontology_skills
)

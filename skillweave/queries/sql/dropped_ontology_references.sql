WITH concepts AS (
    SELECT name AS concept FROM ontology_records WHERE kind = 'concept'
), dropped AS (
    SELECT name, field_name, element, 'unknown_concept' AS reason,
           (SELECT min(concept) FROM concepts WHERE slug(concept) = nullif(slug(element), '')) AS suggestion
    FROM ontology_elements
    JOIN ontology_link_lists USING (field_name)
    ANTI JOIN concepts ON concept = element
    WHERE field_name <> 'technicalDomains'
    UNION ALL
    SELECT name, field_name, element, if(slug(element) = skill_id, 'self_reference', 'unknown_skill'), NULL
    FROM ontology_elements
    WHERE field_name IN ('impliesKnowingSkills', 'supportedProgrammingLanguages')
      AND (slug(element) = skill_id OR NOT EXISTS (FROM dim_skills s WHERE s.skill_id = slug(element)))
)
SELECT name AS skill_name, field_name, element AS reference, reason, suggestion, count(*) AS occurrences
FROM dropped
GROUP BY ALL

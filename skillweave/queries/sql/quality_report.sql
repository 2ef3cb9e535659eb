WITH checked AS (
    SELECT *
    FROM table_rules, unnest(['curated', 'feed', 'ontology', 'merged', 'serving']) layers(layer)
    WHERE NOT (layer IN ('feed', 'ontology') AND regexp_matches(table_name, 'redirects|tenant'))
      AND NOT (layer = 'feed' AND table_name = 'bridge_skill_implies')
), required AS (
    SELECT layer, table_name, unnest(key_columns || other_required) AS column_name FROM checked
    UNION ALL SELECT 'ontology', 'dim_skill_sources', 'source_uri'
), outcomes(layer, table_name, check_name, column_names, failures) AS (
    SELECT layer, table_name, 'not_null', column_name, count(cells) FILTER ((cells ->> column_name) IS NULL)
    FROM required LEFT JOIN layer_rows USING (layer, table_name) GROUP BY ALL
    UNION ALL
    SELECT layer, table_name, 'unique', array_to_string(key_columns, ','), count(row_count)
    FROM checked LEFT JOIN repeated_layer_keys USING (layer, table_name) GROUP BY layer, table_name, key_columns
    UNION ALL
    SELECT layer, table_name, 'accepted_values', column_name, count(bad_value)
    FROM value_rules LEFT JOIN unaccepted_layer_values USING (layer, table_name, column_name) GROUP BY ALL
    UNION ALL
    SELECT 'serving', table_name, 'relationship', column_name, coalesce(sum(row_count), 0)::BIGINT
    FROM foreign_key_rules LEFT JOIN orphan_references USING (table_name, column_name) GROUP BY ALL
    UNION ALL
    SELECT 'serving', table_name, 'range', column_name, count(bad_value)
    FROM (VALUES ('bridge_capability_skills', 'weight'), ('bridge_skill_implies', 'strength'))
         ranges(table_name, column_name)
    LEFT JOIN out_of_range_weights USING (table_name) GROUP BY ALL
    UNION ALL
    SELECT 'serving', table_name, 'self_loop', 'from_skill_id', count(from_skill_id)
    FROM unnest(['dim_skill_redirects', 'bridge_skill_implies']) t(table_name)
    LEFT JOIN self_loops USING (table_name) GROUP BY ALL
    UNION ALL
    SELECT 'serving', 'dim_skills', 'one_row_per_id', 'skill_id', count(*)
    FROM (SELECT skill_id FROM dim_skills GROUP BY skill_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'serving', 'dim_skills', 'preferred_synonym', 'skill_id', count(*) FROM skills_without_preferred_synonym
)
SELECT *, failures = 0 AS passed
FROM outcomes

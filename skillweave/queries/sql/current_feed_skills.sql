SELECT skill_id, name, description, if(type_name = 'Common Skill', 'soft', 'hard') AS skill_type,
       'published' AS lifecycle_state, imported_at AS created_at, imported_at AS updated_at, 'feed' AS source,
       source_id, COLUMNS('category_'), description_source, COLUMNS('^is_')
FROM current_feed_snapshot

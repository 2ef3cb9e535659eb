SELECT version_label, file_position, source_id, record ->> 'name' AS name,
       record ->> '$.type.id' AS type_id, record ->> '$.type.name' AS type_name, record ->> 'infoUrl' AS info_url,
       record ->> 'description' AS description, record ->> 'descriptionSource' AS description_source,
       try_cast(record ->> '$.category.id' AS BIGINT) AS category_id, record ->> '$.category.name' AS category_name,
       try_cast(record ->> '$.subcategory.id' AS BIGINT) AS subcategory_id,
       record ->> '$.subcategory.name' AS subcategory_name,
       try_cast(record ->> 'isSoftware' AS BOOLEAN) AS is_software,
       try_cast(record ->> 'isLanguage' AS BOOLEAN) AS is_language, payload
FROM accepted_elements
WHERE array_name = 'data'

WITH judged AS (
    SELECT *, CASE
        WHEN record IS NULL THEN ['malformed']
        WHEN array_name = 'attributions' THEN
            [if('NULL' IN (json_type(record, 'name'), json_type(record, 'text')), 'null_attribution', NULL)]
        ELSE [
            if(source_id IS NULL, 'missing_id', NULL),
            if((record ->> 'name') IS NULL, 'missing_name', NULL),
            if(count(source_id) OVER (PARTITION BY version_label, source_id) > 1, 'duplicate_id', NULL),
            if(NOT regexp_full_match(record ->> '$.category.id', '[+-]?\d+')
               OR NOT regexp_full_match(record ->> '$.subcategory.id', '[+-]?\d+'), 'bad_number', NULL),
            if(json_type(record, 'type') NOT IN ('OBJECT', 'NULL')
               OR json_type(record, 'category') NOT IN ('OBJECT', 'NULL')
               OR json_type(record, 'subcategory') NOT IN ('OBJECT', 'NULL')
               OR json_type(record, 'isSoftware') NOT IN ('BOOLEAN', 'NULL')
               OR json_type(record, 'isLanguage') NOT IN ('BOOLEAN', 'NULL'), 'bad_type', NULL)
        ] END AS violations
    FROM export_elements
)
SELECT version_label, array_name, file_position, violation, source_id
FROM judged, unnest(violations) listed(violation)
WHERE violation IS NOT NULL

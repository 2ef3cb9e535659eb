WITH records AS (
    SELECT 'loaded' AS stage, import_batch_id AS delivery, payload::JSON AS record FROM feed_snapshots
    UNION ALL SELECT 'waiting', version_label, record FROM export_elements WHERE array_name = 'data'
), fields AS (
    SELECT *, json_type(record, field_name) AS duckdb_type
    FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM records)
)
SELECT stage, delivery, field_name,
       CASE WHEN duckdb_type = 'VARCHAR' THEN 'string'
            WHEN duckdb_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(duckdb_type) END AS json_type,
       count(*) AS record_count,
       field_name IN ('id', 'name', 'type', 'infoUrl', 'description', 'descriptionSource', 'category', 'subcategory',
                      'isSoftware', 'isLanguage') AS is_mapped
FROM fields
GROUP BY ALL

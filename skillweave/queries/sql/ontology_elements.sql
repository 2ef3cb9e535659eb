-- Every element of every list of every skill record, as JSON text without its outer quotes.
WITH fields AS (
    SELECT *, unnest(json_keys(payload)) AS field_name FROM ontology_records WHERE kind = 'skill'
), items AS (
    SELECT *, unnest(json_extract(payload -> field_name, '$[*]')) AS item FROM fields
)
SELECT name, slug(name) AS skill_id, imported_at, field_name, trim(coalesce(item::VARCHAR, 'null'), '"') AS element
FROM items

-- The waiting elements, with the payload as the JSON object "record" if it is one.
SELECT *, if(array_name = 'data', record ->> 'id', NULL) AS source_id
FROM (
    SELECT *, if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS record
    FROM feed_exports
)

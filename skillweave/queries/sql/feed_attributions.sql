SELECT import_batch_id, coalesce(record ->> 'name', '') AS name, coalesce(record ->> 'text', '') AS text,
       received_at AS imported_at
FROM accepted_elements
WHERE array_name = 'attributions'

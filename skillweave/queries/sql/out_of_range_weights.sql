SELECT table_name, key_1 AS from_id, key_2 AS to_id,
       coalesce(cells ->> 'weight', cells ->> 'strength')::DECIMAL(3, 2) AS bad_value
FROM serving_rows
WHERE bad_value NOT BETWEEN 0 AND 1

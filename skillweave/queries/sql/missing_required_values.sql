SELECT table_name, column_name, key_1, key_2
FROM serving_rows
JOIN (SELECT table_name, unnest(key_columns || other_required) AS column_name FROM table_rules) USING (table_name)
WHERE (cells ->> column_name) IS NULL

SELECT layer, table_name, cells ->> key_columns[1] AS key_1, cells ->> key_columns[2] AS key_2, count(*) AS row_count
FROM layer_rows
JOIN table_rules USING (table_name)
WHERE len(key_columns) = 2 OR key_1 IS NOT NULL
GROUP BY ALL
HAVING row_count > 1

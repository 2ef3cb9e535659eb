SELECT layer, table_name, column_name, cells ->> column_name AS bad_value, count(*) AS row_count
FROM layer_rows
JOIN value_rules USING (layer, table_name)
WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL

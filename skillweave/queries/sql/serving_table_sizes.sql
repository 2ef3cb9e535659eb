SELECT table_name, count(cells) AS row_count, count(DISTINCT [key_1, key_2]) FILTER (cells IS NOT NULL) AS key_count
FROM table_rules
LEFT JOIN serving_rows USING (table_name)
GROUP BY ALL

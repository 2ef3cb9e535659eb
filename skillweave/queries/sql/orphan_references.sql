WITH ids AS (
    SELECT table_name, column_name, parent, cells ->> column_name AS missing_id
    FROM serving_rows
    JOIN foreign_key_rules USING (table_name)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM ids
ANTI JOIN serving_rows known ON known.table_name = parent AND known.key_1 = missing_id
WHERE missing_id IS NOT NULL
GROUP BY ALL

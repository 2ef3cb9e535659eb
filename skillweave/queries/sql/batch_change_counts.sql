-- The changes of every loaded or promoted batch against its predecessor.
WITH pairs AS (
    SELECT import_batch_id AS newer, previous_batch_id AS older, true AS is_loaded FROM feed_batches
    UNION ALL SELECT import_batch_id, previous_batch_id, false FROM promotions
), changes AS (
    SELECT newer, older, is_loaded, CASE
        WHEN bool_and(import_batch_id = newer) THEN 'added'
        WHEN bool_and(import_batch_id = older) THEN 'removed'
        WHEN count(DISTINCT [name]) = 2 THEN 'renamed'
        WHEN count(DISTINCT [type_name]) = 2 THEN 'type_changed'
        WHEN count(DISTINCT [description]) = 2 THEN 'description_changed'
        WHEN count(DISTINCT [category_id]) = 2 THEN 'category_changed'
        WHEN count(DISTINCT [subcategory_id]) = 2 THEN 'subcategory_changed' END AS change_type
    FROM pairs
    JOIN snapshots_after_import ON import_batch_id IN (newer, older)
    WHERE older IS NOT NULL
    GROUP BY newer, older, is_loaded, source_id
)
SELECT newer AS import_batch_id, older AS previous_batch_id, change_type, count(*) AS cnt, is_loaded
FROM changes
WHERE change_type IS NOT NULL
GROUP BY ALL

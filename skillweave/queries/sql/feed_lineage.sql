-- The current batch, at age 0, and its predecessors.
WITH RECURSIVE chain AS (
    SELECT import_batch_id, previous_batch_id, 0 AS age, imported_at AS valid_from, NULL::TIMESTAMPTZ AS valid_to
    FROM feed_batches WHERE is_current
    UNION ALL
    SELECT b.import_batch_id, b.previous_batch_id, age + 1, b.imported_at, valid_from
    FROM chain JOIN feed_batches b ON b.import_batch_id = chain.previous_batch_id
)
SELECT * EXCLUDE (previous_batch_id) FROM chain

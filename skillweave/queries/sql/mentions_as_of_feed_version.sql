WITH dated AS (
    SELECT DISTINCT ON (mention_id) mention_id, import_batch_id, nullif(fold(raw_text), '') AS term
    FROM skill_mentions LEFT JOIN feed_lineage ON valid_from <= observed_at
    ORDER BY valid_from DESC, age
)
SELECT DISTINCT ON (mention_id)
       mention_id, dated.import_batch_id, past.skill_id, past.name AS name_then, today.name AS name_now
FROM dated
LEFT JOIN feed_snapshots past ON past.import_batch_id = dated.import_batch_id AND fold(past.name) = term
LEFT JOIN current_feed_snapshot today ON today.source_id = past.source_id
ORDER BY past.skill_id

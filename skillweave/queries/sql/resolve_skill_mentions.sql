SELECT mention_id, term, candidate_count, matched_skill_id, skill_id
FROM resolved_mentions

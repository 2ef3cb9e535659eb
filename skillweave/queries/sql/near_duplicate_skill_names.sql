-- DuckDB counts edits in bytes, so within a pair every character is first replaced by a one-byte stand-in.
WITH named AS (
    SELECT skill_id, name, fold(name) AS text FROM dim_skills WHERE length(text) >= 8
), pairs AS (
    SELECT a, b, array_to_string(list_distinct(string_split(a.text || b.text, '')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS stand_ins
    FROM named a JOIN named b ON a.skill_id < b.skill_id
    WHERE abs(length(a.text) - length(b.text)) <= 2 AND levenshtein(a.text, b.text) <= 8
)
SELECT a.skill_id AS skill_a_id, b.skill_id AS skill_b_id, a.name AS name_a, b.name AS name_b,
       levenshtein(translate(a.text, alphabet, stand_ins), translate(b.text, alphabet, stand_ins))::INTEGER
           AS edit_distance,
       EXISTS (FROM dim_skill_redirects WHERE list_sort([from_skill_id, to_skill_id]) = [a.skill_id, b.skill_id])
           AS has_redirect
FROM pairs
WHERE edit_distance <= 2

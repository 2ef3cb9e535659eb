-- Two texts are one edit apart if they agree on both sides of one character or of one gap.
WITH cuts AS (
    SELECT term, left(term, place) AS head, substr(term, place + width + 1) AS tail
    FROM (SELECT term FROM unresolved_terms UNION SELECT term FROM served_terms),
         unnest(range(length(term) + 1)) places(place), unnest([0, 1]) widths(width)
)
SELECT typed.term, skill_id, min(known.term) AS nearest_synonym, mention_count,
       count(*) OVER (PARTITION BY typed.term) AS skill_count
FROM (FROM unresolved_terms JOIN cuts USING (term)) typed
JOIN (FROM served_terms JOIN cuts USING (term)) known USING (head, tail)
WHERE length(typed.term) >= 6
GROUP BY typed.term, skill_id, mention_count

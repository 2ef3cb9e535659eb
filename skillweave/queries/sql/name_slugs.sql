SELECT name, slug(name) AS slug, coalesce(nullif(slug(lowered), ''), 'unnamed') AS id_base
FROM (
    -- DuckDB lower-cases the dotted capital I without the combining dot that Unicode adds.
    SELECT name, lower(replace(name, chr(304), 'i' || chr(775))) AS lowered
    FROM (SELECT name FROM feed_snapshots UNION SELECT name FROM ontology_records)
)

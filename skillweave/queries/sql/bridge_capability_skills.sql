SELECT * EXCLUDE (curated_rows)
FROM counted_capability_links

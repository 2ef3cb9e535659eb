SELECT *
FROM repeated_layer_keys
WHERE layer IN ('curated', 'serving')

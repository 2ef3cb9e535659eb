SELECT * EXCLUDE (layer)
FROM quality_report
WHERE layer = 'serving'

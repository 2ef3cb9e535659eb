SELECT *
FROM quality_report
WHERE layer <> 'serving'

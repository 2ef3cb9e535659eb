SELECT * EXCLUDE (layer)
FROM unaccepted_layer_values
WHERE layer = 'serving'

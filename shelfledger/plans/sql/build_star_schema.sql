-- uses: model_sizes
SELECT model, layer, row_count FROM model_sizes WHERE snapshot = 'current'

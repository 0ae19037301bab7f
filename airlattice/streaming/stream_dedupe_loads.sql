SELECT DISTINCT * EXCLUDE (row_id, load_id, loaded_at) FROM market_staging

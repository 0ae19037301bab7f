SELECT * EXCLUDE (row_id, load_id, loaded_at), row_id, loaded_at, count(*) OVER (PARTITION BY mktid) AS deliveries
FROM market_staging
QUALIFY row_number() OVER (PARTITION BY mktid ORDER BY loaded_at DESC, row_id DESC) = 1

SELECT *, 'kept' AS outcome FROM market_data WHERE mktid NOT IN (SELECT mktid FROM market_staging)
UNION ALL
SELECT * EXCLUDE (row_id, load_id, loaded_at), if(mktid IN (SELECT mktid FROM market_data), 'replaced', 'inserted')
FROM (FROM market_staging QUALIFY row_number() OVER (PARTITION BY mktid ORDER BY loaded_at DESC, row_id DESC) = 1)

SELECT loaded_at::DATE AS load_day, year, quarter, count(*) AS row_count, count(*) - count(mktmilesflown) AS null_miles,
       count(*) FILTER (o.airport_id IS NULL OR d.airport_id IS NULL) AS unknown_airports,
       max(loaded_at) AS last_loaded_at
FROM market_staging
LEFT JOIN newest_airports o ON originairportid = o.airport_id
LEFT JOIN newest_airports d ON destairportid = d.airport_id
GROUP BY ALL

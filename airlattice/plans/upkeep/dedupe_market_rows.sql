SELECT *, count(*) OVER (PARTITION BY mktid) AS versions
FROM (SELECT *, count(*) AS copies FROM market_data GROUP BY ALL)

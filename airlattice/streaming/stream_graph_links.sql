SELECT * FROM (
    SELECT year, carrier, o.airport AS source, d.airport AS target, count(*) AS joined_rows,
           avg(mktmilesflown) AS value
    FROM market_staging
    JOIN carriers ON opcarrier = carrier
    JOIN coded_airports o ON originairportid = o.airport_id
    JOIN coded_airports d ON destairportid = d.airport_id
    WHERE carrier IN ('UA', 'WN', 'AA', 'DL', 'AS')
    GROUP BY ALL)
QUALIFY source = min(source) OVER (PARTITION BY year, carrier, least(source, target), greatest(source, target))

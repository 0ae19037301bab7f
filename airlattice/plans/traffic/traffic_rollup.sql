SELECT CASE WHEN grouping(quarter) = 0 THEN 'quarter_carrier' WHEN grouping(opcarrier) = 0 THEN 'year_carrier'
            WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS grain,
       year, quarter, opcarrier, count(*) AS markets, count(DISTINCT itinid) AS itineraries,
       sum(passengers)::BIGINT AS passengers, fsum(passengers * mktfare) AS revenue,
       sum(passengers * mktmilesflown) AS passenger_miles
FROM market_data
GROUP BY GROUPING SETS ((year, quarter, opcarrier), (year, opcarrier), (year), ())
HAVING count(*) > 0

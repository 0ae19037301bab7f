SELECT year, least(o.city_market_id, d.city_market_id) AS city_a,
       greatest(o.city_market_id, d.city_market_id) AS city_b,
       count(*) AS markets, coalesce(sum(passengers), 0)::BIGINT AS passengers,
       count(DISTINCT (airport_a, airport_b)) AS airport_pairs, count(DISTINCT opcarrier) AS carriers,
       avg(mktmilesflown) AS mean_miles, avg(mktfare) AS mean_fare
FROM markets_between
JOIN newest_airports o ON originairportid = o.airport_id
JOIN newest_airports d ON destairportid = d.airport_id
WHERE o.city_market_id <> d.city_market_id
GROUP BY ALL

SELECT year, row_number() OVER (PARTITION BY year ORDER BY passengers DESC, airport_a, airport_b)::INT AS route_rank,
       airport_a, airport_b, a.airport AS code_a, b.airport AS code_b, passengers, markets,
       passengers / sum(passengers) OVER (PARTITION BY year) AS passenger_share
FROM (SELECT year, airport_a, airport_b, sum(passengers)::BIGINT AS passengers, count(*) AS markets
      FROM markets_between WHERE passengers > 0 GROUP BY ALL)
LEFT JOIN newest_airports a ON a.airport_id = airport_a
LEFT JOIN newest_airports b ON b.airport_id = airport_b
QUALIFY route_rank <= 100

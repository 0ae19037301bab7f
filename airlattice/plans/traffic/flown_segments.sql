WITH flights AS (
    SELECT year, path, coalesce(passengers, 0) AS people, unnest(range(1, len(path))) AS flight
    FROM (SELECT *, string_split(airportgroup, ':') AS path FROM market_data)
    WHERE NOT list_contains(path, '')
)
SELECT year, path[flight] AS from_airport, path[flight + 1] AS to_airport, count(*) AS coupons,
       sum(people)::BIGINT AS passengers, sum(if(len(path) = 2, people, 0))::BIGINT AS local_passengers,
       sum(if(flight + 1 < len(path), people, 0))::BIGINT AS onward_passengers
FROM flights GROUP BY ALL

WITH paths AS (
    SELECT year, opcarrier, passengers, string_split(airportgroup, ':') AS path
    FROM market_data WHERE passengers > 0 AND opcarrier IS NOT NULL AND len(path) > 1 AND NOT list_contains(path, '')
), visits AS (
    SELECT year, opcarrier, unnest([path[1], path[-1]]) AS airport, passengers AS staying, 0 AS changing FROM paths
    UNION ALL
    SELECT year, opcarrier, unnest(path[2:-2]), 0, passengers FROM paths
)
SELECT year, opcarrier, airport, sum(staying)::BIGINT AS local_passengers,
       sum(changing)::BIGINT AS connecting_passengers, sum(changing) / sum(staying + changing) AS connecting_share
FROM visits GROUP BY ALL HAVING connecting_passengers > 0

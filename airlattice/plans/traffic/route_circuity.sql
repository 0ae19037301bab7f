WITH positions AS (
    SELECT airport_id,
           [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))] AS direction
    FROM newest_airports WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), measured AS (
    SELECT m.*, 2 * 3958.8 * asin(least(1, list_distance(o.direction, d.direction) / 2)) AS direct_miles
    FROM market_data m JOIN positions o ON originairportid = o.airport_id JOIN positions d ON destairportid = d.airport_id
)
SELECT year, opcarrier, originairportid, destairportid, count(*) AS markets, direct_miles,
       avg(mktmilesflown) AS mean_miles, avg(mktmilesflown / direct_miles) AS circuity,
       avg(if(mktcoupons = 1, 1, 0)) AS nonstop_share
FROM measured WHERE opcarrier IS NOT NULL AND mktmilesflown > 0 AND direct_miles >= 1
GROUP BY ALL

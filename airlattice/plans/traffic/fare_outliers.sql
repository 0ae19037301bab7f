WITH quartiles AS (
    SELECT originairportid, destairportid, count(*) AS route_markets,
           list(mktfare ORDER BY mktfare)[ceil(count(*) / 4)::BIGINT] AS q1_fare,
           list(mktfare ORDER BY mktfare)[ceil(3 * count(*) / 4)::BIGINT] AS q3_fare
    FROM market_data WHERE mktfare IS NOT NULL GROUP BY 1, 2
), in_cents AS (
    SELECT *, round(100 * mktfare) AS fare, round(100 * q1_fare) AS q1, round(100 * q3_fare) AS q3
    FROM market_data JOIN quartiles USING (originairportid, destairportid) WHERE route_markets >= 8
)
SELECT mktid, year, originairportid, destairportid, mktfare, q1_fare, q3_fare, route_markets,
       if(fare < q1, 'low', 'high') AS side
FROM in_cents WHERE q1 - fare > 3 * (q3 - q1) OR fare - q3 > 3 * (q3 - q1)

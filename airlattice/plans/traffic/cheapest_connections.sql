WITH direct AS (
    SELECT year, opcarrier, originairportid, destairportid, avg(mktfare) AS direct_fare
    FROM markets_between WHERE opcarrier IS NOT NULL AND mktfare > 0 GROUP BY ALL
), twos AS (
    SELECT a.year, a.opcarrier, a.originairportid, b.destairportid, min(a.direct_fare + b.direct_fare) AS two
    FROM direct a JOIN direct b ON a.year = b.year AND a.opcarrier = b.opcarrier AND a.destairportid = b.originairportid
    GROUP BY ALL
), threes AS (
    SELECT a.year, a.opcarrier, a.originairportid, b.destairportid, min(a.two + b.direct_fare) AS three
    FROM twos a JOIN direct b ON a.year = b.year AND a.opcarrier = b.opcarrier AND a.destairportid = b.originairportid
    GROUP BY ALL
)
SELECT direct.*, least(direct_fare, two) AS best_of_two, least(direct_fare, two, three) AS best_of_three
FROM direct
LEFT JOIN twos USING (year, opcarrier, originairportid, destairportid)
LEFT JOIN threes USING (year, opcarrier, originairportid, destairportid)

WITH versions AS (SELECT airport_id, airport, count(*) AS copies FROM coded_airports GROUP BY ALL)
SELECT year, carrier, o.airport AS origin, d.airport AS destination, count(*) AS markets,
       min(o.copies * d.copies) AS min_factor, max(o.copies * d.copies) AS max_factor,
       sum(mktmilesflown * o.copies * d.copies) / sum(o.copies * d.copies) AS joined_mean,
       avg(mktmilesflown) AS plain_mean
FROM listed_markets JOIN versions o ON originairportid = o.airport_id JOIN versions d ON destairportid = d.airport_id
WHERE mktmilesflown IS NOT NULL
GROUP BY ALL
HAVING min_factor <> max_factor

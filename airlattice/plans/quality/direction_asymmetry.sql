SELECT year, carrier, least(source, target) AS airport_a, greatest(source, target) AS airport_b,
       count(*) FILTER (source < target) AS kept_rows, count(*) FILTER (source > target) AS dropped_rows,
       avg(mktmilesflown) FILTER (source < target) AS kept_miles,
       avg(mktmilesflown) FILTER (source > target) AS dropped_miles, avg(mktmilesflown) AS pooled_miles
FROM pairings
GROUP BY ALL
HAVING kept_rows > 0 AND dropped_rows > 0

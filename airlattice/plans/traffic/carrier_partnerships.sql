WITH taken AS (FROM markets_between WHERE tkcarrier IS NOT NULL AND opcarrier IS NOT NULL)
SELECT year, tkcarrier, opcarrier, count(*) AS markets,
       count(*) / sum(count(*)) OVER (PARTITION BY year, tkcarrier) AS sold_share,
       count(DISTINCT (airport_a, airport_b)) AS airport_pairs,
       count(DISTINCT (airport_a, airport_b)) FILTER (
           (year, tkcarrier, airport_a, airport_b) NOT IN (SELECT (year, opcarrier, airport_a, airport_b) FROM taken))
           AS added_pairs
FROM taken GROUP BY 1, 2, 3

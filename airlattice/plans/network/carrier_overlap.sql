WITH networks AS (
    SELECT year, carrier, list(link) AS own, coalesce(list(link) FILTER (operators = 2), []) AS contested,
           list(airport_a) || list(airport_b) AS airports
    FROM (SELECT *, (airport_a, airport_b) AS link,
                 count(*) OVER (PARTITION BY year, airport_a, airport_b) AS operators
          FROM pairs)
    GROUP BY ALL
)
SELECT a.year, a.carrier AS carrier_a, b.carrier AS carrier_b, len(a.own) AS links_a, len(b.own) AS links_b,
       len(list_intersect(a.own, b.own)) AS shared_links,
       len(list_intersect(a.contested, b.contested)) AS exclusive_links,
       len(list_intersect(a.airports, b.airports)) AS shared_airports,
       shared_links / (links_a + links_b - shared_links) AS jaccard
FROM networks a JOIN networks b ON a.year = b.year AND a.carrier < b.carrier

WITH corners AS (
    SELECT x.year, x.carrier, x.airport, count(*) AS found
    FROM arcs x
    JOIN arcs y USING (year, carrier, airport)
    JOIN pairs p ON p.year = x.year AND p.carrier = x.carrier AND p.airport_a = x.neighbour AND p.airport_b = y.neighbour
    GROUP BY ALL
)
SELECT year, carrier, airport, degree, coalesce(found, 0) AS triangles,
       if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM degrees LEFT JOIN corners USING (year, carrier, airport)

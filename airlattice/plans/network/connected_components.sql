WITH RECURSIVE reached(year, carrier, airport, start) AS (
    SELECT year, carrier, airport, airport FROM nodes
    UNION
    SELECT year, carrier, neighbour, start FROM reached JOIN arcs USING (year, carrier, airport) WHERE start < neighbour
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY year, carrier, component) AS component_size
    FROM (SELECT year, carrier, airport, min(start) AS component FROM reached GROUP BY ALL)
)
SELECT *, component = first(component) OVER (PARTITION BY year, carrier ORDER BY component_size DESC, component)
           AS in_largest
FROM sized

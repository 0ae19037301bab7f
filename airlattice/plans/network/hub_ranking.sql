SELECT d.year, d.carrier,
       row_number() OVER (PARTITION BY d.year, d.carrier ORDER BY d.degree DESC, d.airport)::INT AS hub_rank,
       d.airport, d.degree,
       d.degree / (SELECT count(*) FROM pairs p WHERE p.year = d.year AND p.carrier = d.carrier) AS link_share,
       coalesce(earlier.degree, 0) AS previous_degree
FROM degrees d
LEFT JOIN degrees earlier ON earlier.year = d.year - 1 AND earlier.carrier = d.carrier AND earlier.airport = d.airport
WHERE d.degree > 0
QUALIFY hub_rank <= 10

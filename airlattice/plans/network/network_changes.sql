WITH flips AS (
    SELECT year, carrier, airport_a, airport_b, bool_or(has_now) AS has_now
    FROM (SELECT year, carrier, airport_a, airport_b, true AS has_now FROM pairs
          UNION ALL
          SELECT year + 1, carrier, airport_a, airport_b, false FROM pairs)
    WHERE year IN (SELECT year FROM market_data) AND year - 1 IN (SELECT year FROM market_data)
    GROUP BY ALL HAVING count(*) = 1
), dated AS (
    SELECT *, (SELECT max(p.year) FROM pairs p
               WHERE p.carrier = f.carrier AND p.airport_a = f.airport_a AND p.airport_b = f.airport_b
                 AND p.year < f.year) AS last_year
    FROM flips f
)
SELECT year, carrier, airport_a, airport_b,
       CASE WHEN NOT has_now THEN 'closed' WHEN last_year IS NULL THEN 'opened' ELSE 'resumed' END AS status, last_year
FROM dated

WITH service AS (
    SELECT year, airport_a, airport_b, opcarrier, sum(passengers) AS passengers, sum(passengers * mktfare) AS paid
    FROM markets_between
    WHERE passengers > 0 AND mktfare BETWEEN 25 AND 2500 AND opcarrier IN (SELECT code FROM airlines)
    GROUP BY ALL),
rosters AS (
    SELECT year, airport_a, airport_b, list(opcarrier ORDER BY opcarrier) AS carriers FROM service GROUP BY ALL),
incumbency AS (
    SELECT past.year + 1 AS year, past.airport_a, past.airport_b,
           list(past.opcarrier ORDER BY past.opcarrier) AS incumbents,
           sum(past.paid) / sum(past.passengers) AS fare_before, sum(later.paid) / sum(later.passengers) AS fare_after
    FROM service past
    LEFT JOIN service later
        ON (later.year, later.airport_a, later.airport_b, later.opcarrier)
         = (past.year + 2, past.airport_a, past.airport_b, past.opcarrier)
    GROUP BY ALL),
controls AS (
    SELECT pair.year, pair.airport_a, pair.airport_b, fare_after / fare_before AS ratio
    FROM incumbency pair
    JOIN rosters ON (rosters.airport_a, rosters.airport_b) = (pair.airport_a, pair.airport_b)
    WHERE rosters.year - pair.year IN (0, 1) AND carriers = incumbents
    GROUP BY ALL HAVING count(*) = 2),
entries AS (
    SELECT year, airport_a, airport_b, opcarrier AS entrant, len(incumbents) AS incumbents, fare_before, fare_after
    FROM incumbency JOIN service USING (year, airport_a, airport_b)
    WHERE NOT list_contains(incumbency.incumbents, opcarrier))
SELECT *, fare_after / fare_before / control_ratio AS relative_change
FROM (SELECT entries.*, count(ratio) AS control_pairs, exp(avg(ln(ratio))) AS control_ratio
      FROM entries
      LEFT JOIN controls
          ON controls.year = entries.year
          AND len(list_intersect([controls.airport_a, controls.airport_b], [entries.airport_a, entries.airport_b])) = 1
      GROUP BY ALL)

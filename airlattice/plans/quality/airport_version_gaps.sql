SELECT airport_id, year, quarter, count(*) FILTER (departs) AS departures, count(*) FILTER (NOT departs) AS arrivals
FROM (SELECT year, quarter, make_date(year, 3 * quarter - 2, 1) AS first_day,
             unnest([originairportid, destairportid]) AS airport_id, unnest([true, false]) AS departs
      FROM market_data WHERE quarter BETWEEN 1 AND 4) m
WHERE airport_id IN (SELECT airport_id FROM airport_codes)
  AND NOT EXISTS (
      SELECT 1 FROM airport_codes a
      WHERE a.airport_id = m.airport_id
        AND first_day BETWEEN coalesce(airport_start_date, '-infinity') AND coalesce(airport_thru_date, 'infinity'))
GROUP BY ALL

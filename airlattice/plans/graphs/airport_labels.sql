SELECT year, carrier, concat(display_airport_name, '-', display_city_market_name_full) AS label,
       count(DISTINCT airport_id) AS airport_ids, count(DISTINCT row_no) AS markets
FROM (SELECT *, unnest([originairportid, destairportid]) AS airport_id
      FROM (SELECT *, row_number() OVER () AS row_no FROM listed_markets))
JOIN airport_codes USING (airport_id)
GROUP BY ALL

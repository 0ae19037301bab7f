SELECT year, carrier, airport, node_index, 1 AS node_group, node_id,
       bool_or(is_origin) AS is_origin, bool_or(NOT is_origin) AS is_destination
FROM nodes JOIN market_ends USING (year, carrier, airport) JOIN code_details USING (airport)
GROUP BY ALL

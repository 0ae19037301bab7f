SELECT year, carrier, source, target, source_index, target_index, fare AS value,
       s.node_id AS source_node_id, s.name AS source_name, s.city AS source_city,
       t.node_id AS target_node_id, t.name AS target_name, t.city AS target_city
FROM links JOIN code_details s ON s.airport = source JOIN code_details t ON t.airport = target

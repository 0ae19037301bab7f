SELECT year, carrier, airline, node_count, directed_edge_count, link_count,
       link_count - edge_lines AS null_weight_count, object_name, body
FROM major_graphs JOIN edge_lists USING (year, carrier)

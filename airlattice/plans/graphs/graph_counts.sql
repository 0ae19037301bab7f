SELECT year, carrier, node_count, directed_edge_count, link_count, airline FROM graphs

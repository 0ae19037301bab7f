SELECT year, carrier, airline, markets, node_count AS nodes, (coalesce(sum(degree), 0) // 2)::BIGINT AS links,
       count(*) FILTER (degree = 0) AS isolated_nodes, coalesce(max(degree), 0) AS max_degree,
       CASE WHEN node_count > 1 THEN sum(degree) / (node_count * (node_count - 1)) END AS density
FROM graphs LEFT JOIN degrees USING (year, carrier)
GROUP BY 1, 2, 3, 4, 5

WITH lines(year, carrier, section, first_code, second_code, line, weight) AS (
    SELECT year, carrier, unnest([1, 3, 5, 6]), '', '', unnest(['Nodes', 'Edges', 'Operator', airline]), NULL
    FROM graphs
    UNION ALL
    SELECT year, carrier, 2, airport, '', concat_ws('|', node_index, airport, node_id), NULL
    FROM nodes JOIN code_details USING (airport)
    UNION ALL
    SELECT year, carrier, 4, source, target,
           concat(source_index, '|', target_index, '||', s.name, '|', s.city, '|', t.name, '|', t.city), fare
    FROM links JOIN code_details s ON s.airport = source JOIN code_details t ON t.airport = target
)
SELECT carrier, concat_ws('_', year, carrier, node_count, directed_edge_count, 'fares.csv') AS object_name,
       row_number() OVER (PARTITION BY carrier ORDER BY section, first_code, second_code)::INT AS line_no,
       line, weight
FROM major_graphs JOIN lines USING (year, carrier)

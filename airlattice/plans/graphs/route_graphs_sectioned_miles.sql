WITH lines(year, carrier, section, first_code, second_code, line, weight) AS (
    SELECT year, carrier, unnest([1, 3, 5, 6]), '', '', unnest(['Nodes', 'Edges', 'Operator', airline]), NULL
    FROM graphs
    UNION ALL
    SELECT year, carrier, 2, airport, '', node_index || '|' || airport, NULL FROM nodes
    UNION ALL
    SELECT year, carrier, 4, source, target, concat_ws('|', source_index, target_index, '', source, target), miles
    FROM links
)
SELECT carrier, concat_ws('_', year, airline, node_count, directed_edge_count, 'miles.text') AS object_name,
       row_number() OVER (PARTITION BY carrier ORDER BY section, first_code, second_code)::INT AS line_no,
       line, weight
FROM major_graphs JOIN lines USING (year, carrier)

WITH documents AS (
    SELECT *, concat_ws('_', year, airline, node_count, directed_edge_count, measure) || '.json' AS object_name
    FROM (SELECT *, unnest(['miles', 'fares']) AS measure FROM major_graphs)
)
SELECT carrier, object_name, airline, 'node' AS element, node_index AS pos,
       airport AS source, NULL::VARCHAR AS target, NULL::DOUBLE AS value
FROM documents JOIN nodes USING (year, carrier)
UNION ALL
SELECT carrier, object_name, airline, 'link',
       (row_number() OVER (PARTITION BY carrier, measure ORDER BY source, target) - 1)::INT,
       source, target, if(measure = 'miles', miles, fare)
FROM documents JOIN links USING (year, carrier)

WITH quarter_nodes AS (
    SELECT *, row_number() OVER (PARTITION BY year, quarter, carrier ORDER BY airport) - 1 AS node_index
    FROM (SELECT DISTINCT year, quarter, carrier, airport FROM market_ends)
), quarter_routes AS (
    SELECT year, quarter, carrier, measure, source, target,
           sum(round(amount * 100)::BIGINT) // (100 * count(amount)) AS weight,
           source = min(source) OVER (
               PARTITION BY year, quarter, carrier, least(source, target), greatest(source, target)) AS is_link
    FROM (SELECT *, unnest(['miles', 'fares']) AS measure, unnest([mktmilesflown, mktfare]) AS amount FROM pairings)
    GROUP BY 1, 2, 3, 4, 5, 6
), rendered AS (
    SELECT r.year, r.quarter, r.carrier, measure, count(*) AS route_count, count(*) FILTER (is_link) AS kept_count,
           string_agg('edges.push_back(edge{' || s.node_index || ',' || t.node_index || ',' || weight || '});' || chr(10),
                      '' ORDER BY source, target) FILTER (is_link) AS text
    FROM quarter_routes r
    JOIN quarter_nodes s ON (s.year, s.quarter, s.carrier, s.airport) = (r.year, r.quarter, r.carrier, r.source)
    JOIN quarter_nodes t ON (t.year, t.quarter, t.carrier, t.airport) = (r.year, r.quarter, r.carrier, r.target)
    GROUP BY ALL
)
SELECT year, quarter, carrier, measure, coalesce(airports, 0) AS node_count,
       coalesce(route_count, 0) AS directed_edge_count, coalesce(kept_count, 0) AS link_count,
       concat_ws('_', year, quarter, carrier, airline, node_count, directed_edge_count, measure) || '.text' AS object_name,
       chr(10) || coalesce(text, '') AS body
FROM (SELECT DISTINCT year, quarter, carrier, airline, unnest(['miles', 'fares']) AS measure FROM listed_markets)
LEFT JOIN (SELECT year, quarter, carrier, count(*) AS airports FROM quarter_nodes GROUP BY ALL)
    USING (year, quarter, carrier)
LEFT JOIN rendered USING (year, quarter, carrier, measure)
WHERE carrier IN ('UA', 'WN', 'AA', 'DL', 'AS')

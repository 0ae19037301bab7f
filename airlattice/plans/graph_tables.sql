-- The graphs in plain SQL. Every job's statement may use these tables.
WITH carriers AS (
    SELECT code AS carrier, max(description) AS description, coalesce(max(description), code) AS airline
    FROM airlines GROUP BY code
), listed_markets AS (
    SELECT m.*, c.carrier, c.airline FROM market_data m JOIN carriers c ON m.opcarrier = c.carrier
), coded_airports AS (
    SELECT airport_id, airport FROM airport_codes WHERE airport IS NOT NULL
), newest_airports AS (
    SELECT * FROM airport_codes QUALIFY airport_seq_id = max(airport_seq_id) OVER (PARTITION BY airport_id)
), code_details AS (
    SELECT airport, min(airport_id) OVER (PARTITION BY airport) AS node_id,
           display_airport_name AS name, display_city_market_name_full AS city
    FROM airport_codes QUALIFY airport_seq_id = max(airport_seq_id) OVER (PARTITION BY airport)
), pairings AS (
    SELECT m.*, o.airport AS source, d.airport AS target
    FROM listed_markets m
    JOIN coded_airports o ON m.originairportid = o.airport_id
    JOIN coded_airports d ON m.destairportid = d.airport_id
), market_ends AS (
    SELECT year, quarter, carrier, airport, true AS is_origin
    FROM listed_markets JOIN coded_airports ON originairportid = airport_id
    UNION
    SELECT year, quarter, carrier, airport, false
    FROM listed_markets JOIN coded_airports ON destairportid = airport_id
), nodes AS (
    SELECT *, (row_number() OVER (PARTITION BY year, carrier ORDER BY airport) - 1)::INT AS node_index
    FROM (SELECT DISTINCT year, carrier, airport FROM market_ends)
), routes AS (
    SELECT year, carrier, source, target, count(*) AS joined_rows, avg(mktmilesflown) AS miles, avg(mktfare) AS fare
    FROM pairings GROUP BY ALL
), links AS (
    SELECT r.*, s.node_index AS source_index, t.node_index AS target_index, trunc(r.miles)::BIGINT AS weight
    FROM routes r
    JOIN nodes s ON (s.year, s.carrier, s.airport) = (r.year, r.carrier, r.source)
    JOIN nodes t ON (t.year, t.carrier, t.airport) = (r.year, r.carrier, r.target)
    WHERE NOT EXISTS (
        SELECT 1 FROM routes o
        WHERE o.year = r.year AND o.carrier = r.carrier AND o.source = r.target AND o.target = r.source
          AND o.source < o.target)
), graphs AS (
    SELECT year, carrier, airline, markets,
           (SELECT count(*) FROM nodes x WHERE x.year = g.year AND x.carrier = g.carrier) AS node_count,
           (SELECT count(*) FROM routes x WHERE x.year = g.year AND x.carrier = g.carrier) AS directed_edge_count,
           (SELECT count(*) FROM links x WHERE x.year = g.year AND x.carrier = g.carrier) AS link_count
    FROM (SELECT year, carrier, airline, count(*) AS markets FROM listed_markets GROUP BY ALL) g
), major_graphs AS (
    SELECT * FROM graphs WHERE year = 2019 AND carrier IN ('UA', 'WN', 'AA', 'DL', 'AS')
), edge_lists AS (
    SELECT year, carrier, concat_ws('_', year, airline, node_count, directed_edge_count, 'miles.text') AS object_name,
           count(weight) AS edge_lines,
           chr(10) || coalesce(string_agg(
               'edges.push_back(edge{' || source_index || ',' || target_index || ',' || weight || '});' || chr(10),
               '' ORDER BY source, target), '') AS body
    FROM graphs LEFT JOIN links USING (year, carrier) GROUP BY 1, 2, 3
), pairs AS (
    SELECT year, carrier, least(source, target) AS airport_a, greatest(source, target) AS airport_b, weight
    FROM links WHERE source <> target
), arcs AS (
    SELECT year, carrier, airport_a AS airport, airport_b AS neighbour FROM pairs
    UNION ALL
    SELECT year, carrier, airport_b, airport_a FROM pairs
), degrees AS (
    SELECT year, carrier, airport, count(neighbour) AS degree
    FROM nodes LEFT JOIN arcs USING (year, carrier, airport) GROUP BY ALL
), markets_between AS (
    SELECT *, least(originairportid, destairportid) AS airport_a, greatest(originairportid, destairportid) AS airport_b
    FROM market_data WHERE originairportid <> destairportid
)

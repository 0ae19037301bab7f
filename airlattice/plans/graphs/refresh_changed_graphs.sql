WITH editions AS (
    SELECT is_new, year, carrier, airline, o.airport AS source, d.airport AS target, mktmilesflown
    FROM (SELECT *, unnest([false, true]) AS is_new FROM market_data
          UNION ALL BY NAME
          SELECT *, true AS is_new FROM market_staging)
    JOIN carriers ON opcarrier = carrier
    LEFT JOIN coded_airports o ON originairportid = o.airport_id
    LEFT JOIN coded_airports d ON destairportid = d.airport_id
    WHERE carrier IN ('UA', 'WN', 'AA', 'DL', 'AS')
), names AS (
    SELECT is_new, year, carrier,
           concat_ws('_', year, airline, list_unique(list(source) || list(target)),
                     count(DISTINCT (source, target)) FILTER (source IS NOT NULL AND target IS NOT NULL),
                     'miles.text') AS name
    FROM editions GROUP BY is_new, year, carrier, airline
), edition_links AS (
    SELECT is_new, year, carrier, source, target, trunc(avg(mktmilesflown))::BIGINT AS weight
    FROM editions WHERE source IS NOT NULL AND target IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY source = min(source) OVER (
        PARTITION BY is_new, year, carrier, least(source, target), greatest(source, target))
), changed AS (
    SELECT year, carrier, count(*) AS differing
    FROM (SELECT * EXCLUDE (is_new) FROM edition_links WHERE is_new
          EXCEPT
          SELECT * EXCLUDE (is_new) FROM edition_links WHERE NOT is_new)
    GROUP BY ALL
)
SELECT year, carrier, old_name, new_name, coalesce(differing, 0) AS changed_links,
       CASE WHEN old_name IS NULL THEN 'new' WHEN old_name <> new_name OR differing > 0 THEN 'changed'
            ELSE 'unchanged' END AS status
FROM (SELECT year, carrier, name AS new_name FROM names WHERE is_new)
LEFT JOIN (SELECT year, carrier, name AS old_name FROM names WHERE NOT is_new) USING (year, carrier)
LEFT JOIN changed USING (year, carrier)

WITH legs AS (
    SELECT *, originairportid <> lag(destairportid) OVER (PARTITION BY itinid ORDER BY mktid) AS jumps
    FROM (SELECT DISTINCT itinid, mktid, originairportid, destairportid, mktfare FROM market_data)
)
SELECT itinid, count(*)::INT AS legs,
       CASE WHEN count(DISTINCT mktid) < count(*) OR bool_or(originairportid IS NULL OR destairportid IS NULL)
                THEN 'unknown'
            WHEN count(*) = 1 THEN 'one_way'
            WHEN bool_or(jumps) THEN 'open_jaw'
            WHEN arg_min(originairportid, mktid) <> arg_max(destairportid, mktid) THEN 'chain'
            WHEN count(*) = 2 THEN 'round_trip'
            ELSE 'circle' END AS shape,
       CASE WHEN shape <> 'unknown' THEN string_agg(originairportid || '-' || destairportid, ',' ORDER BY mktid) END
           AS stops,
       sum(mktfare) AS total_fare
FROM legs GROUP BY itinid

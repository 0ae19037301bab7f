SELECT opcarrier, airport_a, airport_b, min(loaded_at) AS first_loaded_at,
       first(mktid ORDER BY loaded_at, row_id) AS first_mktid, count(*) AS sightings
FROM (SELECT *, least(originairportid, destairportid) AS airport_a, greatest(originairportid, destairportid) AS airport_b
      FROM market_staging WHERE opcarrier IS NOT NULL AND originairportid <> destairportid)
ANTI JOIN markets_between USING (opcarrier, airport_a, airport_b)
GROUP BY ALL

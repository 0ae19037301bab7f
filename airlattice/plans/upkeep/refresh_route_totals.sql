SELECT year, opcarrier, originairportid, destairportid, count(*) AS markets, count(mktmilesflown) AS miles_count,
       coalesce(sum(mktmilesflown), 0) AS miles_sum, avg(mktmilesflown) AS mean_miles
FROM (FROM market_data WHERE mktid NOT IN (SELECT mktid FROM market_staging)
      UNION ALL BY NAME
      FROM market_staging QUALIFY row_number() OVER (PARTITION BY mktid ORDER BY loaded_at DESC, row_id DESC) = 1)
WHERE opcarrier IS NOT NULL AND originairportid IS NOT NULL AND destairportid IS NOT NULL
GROUP BY ALL

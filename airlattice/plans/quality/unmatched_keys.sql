WITH ends AS (
    SELECT *, unnest(['origin', 'destination']) AS key_role, unnest([originairportid, destairportid]) AS id
    FROM market_data
), judged AS (
    SELECT year, key_role, id::VARCHAR AS key_value, passengers,
           CASE WHEN id IS NULL THEN 'null_key'
                WHEN id NOT IN (SELECT airport_id FROM airport_codes) THEN 'not_listed'
                WHEN id NOT IN (SELECT airport_id FROM coded_airports) THEN 'null_code' END AS reason
    FROM ends
    UNION ALL
    SELECT year, 'carrier', opcarrier, passengers,
           CASE WHEN opcarrier IS NULL THEN 'null_key' WHEN carrier IS NULL THEN 'not_listed' END
    FROM market_data LEFT JOIN carriers ON opcarrier = carrier
)
SELECT year, key_role, key_value, reason, count(*) AS markets, coalesce(sum(passengers), 0)::BIGINT AS passengers,
       count(*) / max(year_markets) AS year_share
FROM judged JOIN (SELECT year, count(*) AS year_markets FROM market_data GROUP BY year) USING (year)
WHERE reason IS NOT NULL
GROUP BY ALL

WITH quarters AS (
    SELECT originairportid, destairportid, year, quarter, count(*) AS markets, sum(mktfare) AS paid
    FROM market_data WHERE mktfare > 0 GROUP BY ALL
), compared AS (
    SELECT q.*, other.markets AS other_markets, other.paid AS other_paid,
           4 * (q.year - other.year) + q.quarter - other.quarter BETWEEN 0 AND 3 AS is_recent,
           other.year = q.year - 1 AND other.quarter = q.quarter AS is_year_ago
    FROM quarters q JOIN quarters other USING (originairportid, destairportid)
)
SELECT originairportid, destairportid, year, quarter, markets, max(paid) / markets AS mean_fare,
       max(other_paid / other_markets) FILTER (is_year_ago) AS year_ago_fare, mean_fare / year_ago_fare AS fare_ratio,
       sum(other_paid) FILTER (is_recent) / sum(other_markets) FILTER (is_recent) AS trailing_fare
FROM compared GROUP BY 1, 2, 3, 4, 5

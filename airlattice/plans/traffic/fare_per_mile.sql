WITH taken AS (
    SELECT *, (floor(mktmilesflown / 500) * 500)::BIGINT AS band_from
    FROM listed_markets WHERE passengers > 0 AND mktfare > 0 AND mktmilesflown > 0
), placed AS (
    SELECT *, 2 * sum(passengers) OVER (own ORDER BY mktfare) >= sum(passengers) OVER own AS in_upper_half,
           sum(passengers * mktfare) OVER band / sum(passengers * mktmilesflown) OVER band AS band_yield
    FROM taken WINDOW own AS (PARTITION BY year, carrier, band_from), band AS (PARTITION BY year, band_from)
)
SELECT year, carrier, band_from, sum(passengers)::BIGINT AS passengers,
       sum(passengers * mktfare) / sum(passengers * mktmilesflown) AS fare_per_mile,
       min(mktfare) FILTER (in_upper_half) AS median_fare, fare_per_mile / max(band_yield) AS relative_yield
FROM placed GROUP BY 1, 2, 3

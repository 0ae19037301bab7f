WITH items AS (
    SELECT series, opcarrier, airport_a, airport_b, year, quarter,
           sum(passengers) AS quantity, sum(passengers * mktfare) / sum(passengers) AS price
    FROM (SELECT *, unnest([opcarrier, NULL]) AS series FROM markets_between
          WHERE quarter BETWEEN 1 AND 4 AND passengers > 0 AND mktfare BETWEEN 25 AND 2500 AND opcarrier IS NOT NULL)
    GROUP BY ALL),
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY series ORDER BY year, quarter) AS step FROM items),
links AS (
    SELECT later.series AS opcarrier, later.year, later.quarter, count(base.price) AS matched_items,
           sum(later.price * base.quantity) / sum(base.price * base.quantity) AS laspeyres,
           sum(later.price * later.quantity) FILTER (base.price IS NOT NULL)
               / sum(base.price * later.quantity) AS paasche
    FROM numbered later
    LEFT JOIN numbered base
        ON base.series IS NOT DISTINCT FROM later.series AND base.step = later.step - 1
        AND (base.opcarrier, base.airport_a, base.airport_b) = (later.opcarrier, later.airport_a, later.airport_b)
    GROUP BY ALL)
SELECT *, 100 * product(coalesce(sqrt(laspeyres * paasche), 1))
              OVER (PARTITION BY opcarrier ORDER BY year, quarter) AS fare_index
FROM links

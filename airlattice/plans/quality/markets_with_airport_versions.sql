WITH valid AS (
    SELECT year, quarter, a.*
    FROM (SELECT DISTINCT year, quarter, make_date(year, 3 * quarter - 2, 1) AS first_day
          FROM market_data WHERE quarter BETWEEN 1 AND 4)
    JOIN airport_codes a
        ON first_day BETWEEN coalesce(airport_start_date, '-infinity') AND coalesce(airport_thru_date, 'infinity')
    QUALIFY airport_seq_id = max(airport_seq_id) OVER (PARTITION BY year, quarter, airport_id)
)
SELECT mktid, m.year, m.quarter, opcarrier, description AS airline,
       o.airport_seq_id AS origin_seq_id, o.airport AS origin, o.display_airport_name AS origin_name,
       d.airport_seq_id AS dest_seq_id, d.airport AS destination, d.display_airport_name AS dest_name, mktmilesflown
FROM market_data m
LEFT JOIN carriers ON opcarrier = carrier
LEFT JOIN valid o ON o.year = m.year AND o.quarter = m.quarter AND o.airport_id = originairportid
LEFT JOIN valid d ON d.year = m.year AND d.quarter = m.quarter AND d.airport_id = destairportid

WITH staged AS (
    SELECT load_id, mktid, min(loaded_at) OVER (PARTITION BY load_id) AS started_at,
           dense_rank() OVER (ORDER BY itinid, mktid, mktcoupons, year, quarter, originairportid, destairportid,
               airportgroup, tkcarrier, opcarrier, passengers, mktfare, mktmilesflown, nonstopmiles) AS content
    FROM market_staging
), flagged AS (
    SELECT *, turn > min(turn) OVER (PARTITION BY content) AS seen, turn > min(turn) OVER (PARTITION BY mktid) AS known
    FROM (SELECT *, dense_rank() OVER (ORDER BY started_at, load_id) AS turn FROM staged)
), loads AS (
    SELECT load_id, started_at, count(*) AS row_count, count(*) FILTER (seen) AS seen_rows,
           count(*) FILTER (known AND NOT seen) AS revised_rows, list(content ORDER BY content) AS contents
    FROM flagged GROUP BY ALL
)
SELECT * EXCLUDE (contents),
       nullif(first(load_id) OVER (PARTITION BY contents ORDER BY started_at, load_id), load_id) AS same_as_load_id
FROM loads

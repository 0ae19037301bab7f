WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY mktid) AS deliveries
    FROM market_staging QUALIFY row_number() OVER (PARTITION BY mktid ORDER BY loaded_at DESC, row_id DESC) = 1
), compared AS (
    SELECT w.mktid, row_id, deliveries, count(m.mktid) AS stored_rows, concat_ws(',',
        max('itinid') FILTER (w.itinid IS DISTINCT FROM m.itinid),
        max('mktcoupons') FILTER (w.mktcoupons IS DISTINCT FROM m.mktcoupons),
        max('year') FILTER (w.year IS DISTINCT FROM m.year),
        max('quarter') FILTER (w.quarter IS DISTINCT FROM m.quarter),
        max('originairportid') FILTER (w.originairportid IS DISTINCT FROM m.originairportid),
        max('destairportid') FILTER (w.destairportid IS DISTINCT FROM m.destairportid),
        max('airportgroup') FILTER (w.airportgroup IS DISTINCT FROM m.airportgroup),
        max('tkcarrier') FILTER (w.tkcarrier IS DISTINCT FROM m.tkcarrier),
        max('opcarrier') FILTER (w.opcarrier IS DISTINCT FROM m.opcarrier),
        max('passengers') FILTER (w.passengers IS DISTINCT FROM m.passengers),
        max('mktfare') FILTER (w.mktfare IS DISTINCT FROM m.mktfare),
        max('mktmilesflown') FILTER (w.mktmilesflown IS DISTINCT FROM m.mktmilesflown),
        max('nonstopmiles') FILTER (w.nonstopmiles IS DISTINCT FROM m.nonstopmiles)) AS differing
    FROM winners w LEFT JOIN market_data m ON w.mktid = m.mktid
    GROUP BY 1, 2, 3
)
SELECT mktid, row_id, deliveries, stored_rows,
       CASE WHEN stored_rows = 0 THEN 'new' WHEN differing <> '' THEN 'revised' ELSE 'unchanged' END AS status,
       if(stored_rows = 0, '', differing) AS changed_columns
FROM compared

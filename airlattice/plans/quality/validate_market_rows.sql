SELECT mktid, year, quarter, concat_ws(',',
    CASE WHEN originairportid IS NULL OR destairportid IS NULL THEN 'no_airport' END,
    CASE WHEN originairportid = destairportid THEN 'same_airport' END,
    CASE WHEN NOT regexp_full_match(coalesce(opcarrier, ''), '[A-Z0-9]{2,3}') THEN 'bad_carrier' END,
    CASE WHEN coalesce(mktmilesflown, 0) <= 0 THEN 'bad_miles' END,
    CASE WHEN mktmilesflown > 0 AND mktmilesflown < nonstopmiles THEN 'short_miles' END,
    CASE WHEN coalesce(mktfare, -1) < 0 THEN 'bad_fare' END,
    CASE WHEN coalesce(passengers, 0) < 1 THEN 'bad_passengers' END) AS reasons
FROM market_data
WHERE reasons <> ''

SELECT mktid,
       concat(itinid, ',', mktid, ',', mktcoupons, ',', year, ',', quarter, ',', originairportid, ',',
              destairportid, ',', texts[1], ',', texts[2], ',', texts[3], ',', passengers, ',',
              amounts[1], ',', amounts[2], ',', amounts[3], ',', texts[4]) AS line
FROM (
    SELECT *,
           [if(regexp_matches(text, '[,"\r\n]'), '"' || replace(text, '"', '""') || '"', text)
            FOR text IN [airportgroup, tkcarrier, opcarrier, description]] AS texts,
           [regexp_replace(amount::DECIMAL(38, 2)::VARCHAR, '0$', '')
            FOR amount IN [mktfare, mktmilesflown, nonstopmiles]] AS amounts
    FROM market_data LEFT JOIN carriers ON opcarrier = carrier)

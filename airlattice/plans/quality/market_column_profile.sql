WITH cells AS (
    FROM (SELECT year, quarter, COLUMNS(* EXCLUDE (year, quarter))::VARCHAR FROM market_data)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (year, quarter))))
), measured AS (
    SELECT *, if(column_name IN ('airportgroup', 'tkcarrier', 'opcarrier'), length(text), try_cast(text AS DOUBLE))
               AS magnitude
    FROM cells
)
SELECT year, quarter, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count, min(magnitude) AS min_value, max(magnitude) AS max_value
FROM measured GROUP BY ALL

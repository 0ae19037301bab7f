WITH calendar AS (
    SELECT *, row_number() OVER (ORDER BY year, quarter) AS turn, count(*) OVER () AS turns
    FROM (SELECT DISTINCT year, quarter FROM market_data)
), served AS (
    SELECT *, turn - dense_rank() OVER (PARTITION BY opcarrier, airport_a, airport_b ORDER BY turn) AS spell
    FROM markets_between JOIN calendar USING (year, quarter) WHERE opcarrier IS NOT NULL
)
SELECT opcarrier, airport_a, airport_b, min(year) AS first_year, arg_min(quarter, turn) AS first_quarter,
       max(year) AS last_year, arg_max(quarter, turn) AS last_quarter, count(DISTINCT turn)::INT AS quarters,
       count(*) AS markets, bool_or(turn = turns) AS ongoing
FROM served GROUP BY opcarrier, airport_a, airport_b, spell

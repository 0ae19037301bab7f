WITH taken AS (
    FROM markets_between WHERE passengers > 0 AND opcarrier IN (SELECT code FROM airlines)
), shares AS (
    SELECT year, airport_a, airport_b, opcarrier,
           sum(passengers) / sum(sum(passengers)) OVER (PARTITION BY year, airport_a, airport_b) AS share
    FROM taken GROUP BY 1, 2, 3, 4
), concentration AS (
    SELECT year, airport_a, airport_b, count(*) AS carriers, sum(share * share) AS hhi,
           first(opcarrier ORDER BY share DESC, opcarrier) AS leader, max(share) AS leader_share
    FROM shares GROUP BY ALL
)
SELECT year, airport_a, airport_b, sum(passengers)::BIGINT AS passengers, carriers, hhi, leader, leader_share,
       sum(passengers * mktfare) FILTER (mktfare > 0 AND opcarrier = leader)
           / sum(passengers) FILTER (mktfare > 0 AND opcarrier = leader) AS leader_fare,
       sum(passengers * mktfare) FILTER (mktfare > 0 AND opcarrier <> leader)
           / sum(passengers) FILTER (mktfare > 0 AND opcarrier <> leader) AS rival_fare
FROM taken JOIN concentration USING (year, airport_a, airport_b)
GROUP BY ALL

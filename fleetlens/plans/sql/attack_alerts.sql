-- The first failure at which five or more lie within the day before it.
WITH f AS (SELECT host, address, ts, count(*) OVER (PARTITION BY host, address ORDER BY ts
             RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND CURRENT ROW) AS failures
           FROM ({_failures}) x WHERE address IS NOT NULL)
SELECT host, address, min(ts) AS alert_at, arg_min(failures, ts) AS failures
FROM f WHERE failures >= 5 GROUP BY host, address

SELECT host, address, min(ts) AS "start", max(ts) AS "end", count(*) AS attempts,
       coalesce(list_sort(list_distinct(list(user_name) FILTER (WHERE user_name IS NOT NULL))), []) AS users
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY host, address ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst
  FROM (SELECT *, lag(ts) OVER (PARTITION BY host, address ORDER BY ts) AS prev
        FROM ({_failures}) f WHERE address IS NOT NULL) a) b
GROUP BY host, address, burst

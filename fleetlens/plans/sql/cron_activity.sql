WITH r AS (
  SELECT host, source, ts, pid,
         regexp_extract(message, '^\(([^)]+)\) CMD \((.*)\)$', 1) AS user_name,
         regexp_extract(message, '^\(([^)]+)\) CMD \((.*)\)$', 2) AS command
  FROM ({_entries}) e
  WHERE parsed AND tag = 'CRON' AND regexp_matches(message, '^\(([^)]+)\) CMD \((.*)\)$'))
SELECT host, user_name AS "user", command,
       count(DISTINCT {'p': pid, 's': epoch(date_trunc('second', ts))}) AS runs,
       count(DISTINCT CAST(ts AS DATE)) AS days,
       min(ts) AS first_run, max(ts) AS last_run,
       list_sort(list_distinct(list(source))) AS sources
FROM r GROUP BY host, user_name, command

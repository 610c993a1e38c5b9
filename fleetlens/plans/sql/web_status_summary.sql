SELECT host, CAST(ts AS DATE) AS day, substr(status, 1, 1) || 'xx' AS status_class,
       count(*) AS requests,
       coalesce(sum(CASE WHEN size = '-' THEN 0 ELSE try_cast(size AS BIGINT) END), 0) AS bytes
FROM (
  SELECT *, regexp_extract(message, '^[^"]*"[^"]*"[ \t]+([0-9]{3})(?:[ \t]+([^ \t]+))?', 1) AS status,
            regexp_extract(message, '^[^"]*"[^"]*"[ \t]+([0-9]{3})(?:[ \t]+([^ \t]+))?', 2) AS size
  FROM ({_entries}) e WHERE parsed AND source = 'web_access') w
WHERE status <> ''
GROUP BY 1, 2, 3

WITH m AS (
  SELECT host, ts,
         regexp_extract(message, 'open\(\) "([^"]+)" failed \(2: No such file or directory\)', 1) AS path,
         nullif(regexp_extract(message, 'client: ([^ ,]+)', 1), '') AS client
  FROM ({_entries}) e
  WHERE parsed AND source = 'web_error'
    AND regexp_matches(message, 'open\(\) "([^"]+)" failed \(2: No such file or directory\)')),
g AS (SELECT host, path, count(*) AS misses, count(DISTINCT client) AS clients,
             min(ts) AS first_seen, max(ts) AS last_seen
      FROM m GROUP BY host, path),
f AS (SELECT DISTINCT host, path FROM file_stats WHERE kind = 'file')
SELECT g.host, g.path,
       CASE WHEN starts_with(g.path, '/srv/') THEN split_part(g.path, '/', 3) END AS vhost,
       g.misses, g.clients, g.first_seen, g.last_seen, f.path IS NOT NULL AS exists_now
FROM g LEFT JOIN f ON f.host = g.host AND f.path = g.path

WITH entries AS ({_entries}),
top5 AS (
  SELECT host, list(cmd ORDER BY rank) AS top5 FROM (
    SELECT host, cmd, row_number() OVER (PARTITION BY host ORDER BY cpu_pct DESC, pid) AS rank
    FROM (SELECT DISTINCT * FROM processes) p) t
  WHERE rank <= 5 GROUP BY host),
failed AS (
  SELECT host, count(*) FILTER (WHERE tag = 'sshd' AND contains(message, 'Failed password')
         AND ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 1 HOUR
         AND ts <= TIMESTAMPTZ '2025-12-01 00:00:00+00') AS failed_logins
  FROM entries WHERE parsed GROUP BY host)
SELECT m.host, m.uptime_s, m.load1, m.mem_total_kb, m.mem_used_kb,
  (SELECT CASE WHEN f.size_kb > 0 THEN 100.0 * f.used_kb / f.size_kb END
     FROM (SELECT unnest(m.filesystems) AS f) x WHERE f.mount = '/' LIMIT 1) AS root_used_pct,
  coalesce(t.top5, []) AS top5,
  len(list_filter(coalesce(m.sockets, []), lambda s: s.state = 'LISTEN')) AS listening,
  f.failed_logins
FROM machines m LEFT JOIN top5 t ON t.host = m.host LEFT JOIN failed f ON f.host = m.host

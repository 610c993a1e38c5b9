WITH e AS ({_entries}),
chosen AS (
  SELECT host, min(list_position(['syslog', 'messages', 'journal'], source)) AS p
  FROM e WHERE source IN ('syslog', 'messages', 'journal') GROUP BY host)
SELECT e.host, e.path, e.seq, e.source FROM e JOIN chosen c
  ON c.host = e.host AND list_position(['syslog', 'messages', 'journal'], e.source) = c.p

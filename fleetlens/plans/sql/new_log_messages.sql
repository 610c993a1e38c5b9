SELECT tag, regexp_replace(message, '[^ \t]*[0-9][^ \t]*', '#', 'g') AS pattern, count(*) AS entries,
       count(DISTINCT host) AS hosts, min(ts) AS first_seen, max(ts) AS last_seen
FROM ({_entries}) e WHERE parsed AND message <> ''
GROUP BY ALL HAVING min(ts) >= TIMESTAMPTZ '2025-11-24 00:00:00+00'

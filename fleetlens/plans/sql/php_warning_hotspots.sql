WITH p AS (
  SELECT host, ts,
         regexp_extract(message, '(?i)^\[[^\]]*\][ \t]+PHP ([A-Za-z ]+?):[ \t]+(.*) in ([^ \t]+) on line ([0-9]+)', 1) AS level_text,
         regexp_extract(message, '(?i)^\[[^\]]*\][ \t]+PHP ([A-Za-z ]+?):[ \t]+(.*) in ([^ \t]+) on line ([0-9]+)', 2) AS text,
         regexp_extract(message, '(?i)^\[[^\]]*\][ \t]+PHP ([A-Za-z ]+?):[ \t]+(.*) in ([^ \t]+) on line ([0-9]+)', 3) AS script,
         regexp_extract(message, '(?i)^\[[^\]]*\][ \t]+PHP ([A-Za-z ]+?):[ \t]+(.*) in ([^ \t]+) on line ([0-9]+)', 4) AS line_text
  FROM ({_entries}) e
  WHERE parsed AND source = 'php'
    AND regexp_matches(message, '(?i)^\[[^\]]*\][ \t]+PHP ([A-Za-z ]+?):[ \t]+(.*) in ([^ \t]+) on line ([0-9]+)'))
SELECT host, lower(level_text) AS level, script, CAST(line_text AS BIGINT) AS line,
       count(*) AS entries, count(DISTINCT text) AS messages,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM p GROUP BY host, lower(level_text), script, CAST(line_text AS BIGINT)

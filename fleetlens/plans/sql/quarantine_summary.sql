WITH u AS (
  SELECT host, path, seq, any_value(source) AS source, min(collected_at) AS collected_at,
         any_value(line) AS line, count(*) AS copies
  FROM log_lines GROUP BY host, path, seq),
bad AS (
  SELECT host, source, CASE WHEN line IS NULL THEN 'null_line' ELSE 'empty_line' END AS reason,
         collected_at, copies
  FROM u WHERE line IS NULL OR line = ''
  UNION ALL
  SELECT host, source, 'unparsed_time' AS reason, collected_at, copies
  FROM ({_entries}) e WHERE NOT parsed)
SELECT host, source, reason, count(*) AS lines, sum(copies) AS copies,
       min(collected_at) AS first_collected, max(collected_at) AS last_collected
FROM bad GROUP BY host, source, reason

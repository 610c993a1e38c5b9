-- Numbered lines of every capture (copies once): host, source, path, line_no, line.
SELECT host, source, path, line_no, line FROM (
  SELECT host, source, path, len(parts) AS n,
         unnest(range(1, len(parts) + 1)) AS line_no, unnest(parts) AS line
  FROM (SELECT host, path, any_value(source) AS source,
               string_split(any_value(content), chr(10)) AS parts
        FROM captures WHERE content IS NOT NULL GROUP BY host, path) c
) x WHERE NOT (line_no = n AND line = '')

-- Lines without a trailing CR, blank ones skipped.
SELECT host, source, path, line_no, regexp_replace(line, '\r$', '') AS line
FROM ({_lines}) l
WHERE NOT regexp_matches(regexp_replace(line, '\r$', ''), '^[ \t]*$')

SELECT host, 'Update: ' || array_to_string(list(substr(line, 4) ORDER BY line_no), ' ') AS message, count(*) AS count
FROM ({_lines}) l WHERE path = 'git:status' AND NOT regexp_matches(line, '^[ \t\r]*$')
GROUP BY host

WITH ids AS (SELECT DISTINCT host, path AS side, trim(regexp_replace(line, '\r$', ''), ' ' || chr(9)) AS id
             FROM ({_lines}) l WHERE path IN ('git:local', 'git:upstream') AND NOT regexp_matches(line, '^[ \t\r]*$')),
per AS (SELECT host, id, bool_or(side = 'git:local') AS l, bool_or(side = 'git:upstream') AS u FROM ids GROUP BY host, id),
cnt AS (SELECT host, count(*) FILTER (WHERE l AND NOT u) AS ahead, count(*) FILTER (WHERE u AND NOT l) AS behind
        FROM per GROUP BY host),
have AS (SELECT host, bool_or(path = 'git:upstream') AS has_up FROM captures
         WHERE path IN ('git:local', 'git:upstream') GROUP BY host HAVING bool_or(path = 'git:local'))
SELECT h.host,
  CASE WHEN h.has_up THEN coalesce(c.ahead, 0) END AS ahead,
  CASE WHEN h.has_up THEN coalesce(c.behind, 0) END AS behind,
  CASE WHEN NOT h.has_up THEN 'no_upstream' WHEN coalesce(c.behind, 0) > 0 THEN 'behind'
       WHEN coalesce(c.ahead, 0) > 0 THEN 'ahead' ELSE 'up_to_date' END AS state
FROM have h LEFT JOIN cnt c ON c.host = h.host

WITH log_lines AS (SELECT * FROM auth_lines),
e AS (SELECT DISTINCT host, pid, message, date_trunc('second', ts) AS sec,
             substr(message, strpos(message, ' : ') + 3) AS fields
      FROM ({_entries}) x WHERE tag = 'sudo' AND message LIKE '% : %COMMAND=%'),
c AS (SELECT host, sec, trim(split_part(message, ' : ', 1)) AS user_name,
             strpos(split_part(fields, ' ; ', 1), '=') = 0 AS refused,
             substr(message, strpos(message, 'COMMAND=') + 8) AS command FROM e)
SELECT host, user_name,
       EXISTS (SELECT 1 FROM ({_privileged}) p WHERE p.host = c.host AND p.member = c.user_name) AS member,
       count(*) AS commands, count(*) FILTER (WHERE refused) AS refused, count(DISTINCT command) AS distinct_commands,
       min(sec) AS first_at, max(sec) AS last_at
FROM c GROUP BY host, user_name

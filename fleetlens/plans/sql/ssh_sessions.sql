WITH log_lines AS (SELECT * FROM auth_lines),
e AS (SELECT host, pid, message, date_trunc('second', ts) AS sec FROM ({_entries}) x
      WHERE tag = 'sshd' AND pid IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT DISTINCT host, pid, sec, regexp_extract(message, '^pam_unix\(sshd:session\): session (opened|closed) for user ([^( ]+)', 1) AS event,
             regexp_extract(message, '^pam_unix\(sshd:session\): session (opened|closed) for user ([^( ]+)', 2) AS user_name FROM e),
a AS (SELECT DISTINCT host, pid, sec, regexp_extract(message, '^Accepted ([^ ]+) for ([^( ]+) from ([^ ]+) port', 1) AS method,
             regexp_extract(message, '^Accepted ([^ ]+) for ([^( ]+) from ([^ ]+) port', 2) AS user_name,
             regexp_extract(message, '^Accepted ([^ ]+) for ([^( ]+) from ([^ ]+) port', 3) AS address FROM e),
o AS (SELECT host, pid, user_name, sec AS opened_at,
             lag(sec) OVER w AS previous, lead(sec) OVER w AS next
      FROM s WHERE event = 'opened' WINDOW w AS (PARTITION BY host, pid, user_name ORDER BY sec)),
c AS (SELECT o.*, (SELECT min(sec) FROM s WHERE event = 'closed' AND s.host = o.host AND s.pid = o.pid
                   AND s.user_name = o.user_name AND sec >= opened_at AND (next IS NULL OR sec < next)) AS closed_at FROM o),
l AS (SELECT o.host, o.pid, o.user_name, opened_at, method, address,
             row_number() OVER (PARTITION BY o.host, o.pid, o.user_name, opened_at ORDER BY sec DESC, address, method) AS n
      FROM o JOIN a ON a.host = o.host AND a.pid = o.pid AND a.user_name = o.user_name
        AND sec <= opened_at AND (previous IS NULL OR sec > previous))
SELECT c.host, c.pid, c.user_name, c.opened_at, l.method, l.address, c.closed_at,
       date_diff('second', c.opened_at, c.closed_at) AS duration_s
FROM c LEFT JOIN l ON l.n = 1 AND l.host = c.host AND l.pid = c.pid AND l.user_name = c.user_name AND l.opened_at = c.opened_at

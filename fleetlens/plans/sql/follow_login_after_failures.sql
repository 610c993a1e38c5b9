-- Every login with the failures of its address on all hosts in the day before it.
WITH both_logs AS (SELECT * FROM ({_entries}) a
                   UNION ALL SELECT * FROM (WITH log_lines AS (SELECT * FROM auth_lines) SELECT * FROM ({_entries}) b) c),
e AS (SELECT host, message, date_trunc('second', ts) AS sec FROM both_logs WHERE parsed AND tag = 'sshd'),
f AS (SELECT host, sec, nullif(regexp_extract(message, ' from ([^ \t]+)', 1), '') AS address
      FROM e WHERE contains(message, 'Failed password')),
l AS (SELECT DISTINCT host, sec, regexp_extract(message, '^Accepted [^ \t]+ for ([^ \t]+) from ([^ \t]+) port', 1) AS user_name,
             regexp_extract(message, '^Accepted [^ \t]+ for ([^ \t]+) from ([^ \t]+) port', 2) AS address
      FROM e WHERE regexp_matches(message, '^Accepted [^ \t]+ for ([^ \t]+) from ([^ \t]+) port'))
SELECT l.host, l.address, l.user_name, l.sec AS login_at, count(*) AS failures,
       count(DISTINCT f.host) AS attacked_hosts, max(f.sec) AS last_failure
FROM l JOIN f ON f.address = l.address AND f.sec BETWEEN l.sec - INTERVAL 1 DAY AND l.sec
GROUP BY ALL HAVING count(*) >= 5

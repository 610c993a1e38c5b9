SELECT host, path, seq, source, ts, pid,
       regexp_extract(message, '^Accepted ([^ \t]+) for ([^ \t]+) from ([^ \t]+) port ([0-9]+)', 1) AS method,
       regexp_extract(message, '^Accepted ([^ \t]+) for ([^ \t]+) from ([^ \t]+) port ([0-9]+)', 2) AS user_name,
       regexp_extract(message, '^Accepted ([^ \t]+) for ([^ \t]+) from ([^ \t]+) port ([0-9]+)', 3) AS address,
       CAST(regexp_extract(message, '^Accepted ([^ \t]+) for ([^ \t]+) from ([^ \t]+) port ([0-9]+)', 4) AS BIGINT) AS port
FROM ({_entries}) e
WHERE parsed AND tag = 'sshd'
  AND regexp_matches(message, '^Accepted ([^ \t]+) for ([^ \t]+) from ([^ \t]+) port ([0-9]+)')

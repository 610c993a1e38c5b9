SELECT host, regexp_replace(string_split(path, '/')[-1], '\.pub$', '') AS name,
       string_split(any_value(content), chr(10))[1] AS kline
FROM captures WHERE source = 'ssh_pubkey' AND content IS NOT NULL GROUP BY host, path

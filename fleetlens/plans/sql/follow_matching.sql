SELECT host, path, seq, ts, raw FROM ({_entries}) e
WHERE source = 'mail' AND regexp_matches(raw, 'warning|reject')

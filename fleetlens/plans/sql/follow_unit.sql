SELECT host, path, seq, ts, tag, pid, unit, message FROM ({_entries}) e WHERE parsed AND unit = 'pdns.service'

SELECT host, path, seq, source, ts, tag, pid, unit, message, parsed, raw FROM ({_entries}) e

SELECT host, path, seq, source, ts, tag, unit, message FROM ({_entries}) e
WHERE parsed AND tag = 'sshd' AND ts >= TIMESTAMPTZ '2025-11-20 00:00:00+00'
  AND ts < TIMESTAMPTZ '2025-11-21 00:00:00+00' AND contains(message, 'Failed')

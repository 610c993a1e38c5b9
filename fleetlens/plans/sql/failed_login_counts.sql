WITH entries AS ({_entries})
SELECT host,
       count(*) FILTER (WHERE tag = 'sshd' AND contains(message, 'Failed password')
                          AND ts >= TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 7 DAY
                          AND ts <= TIMESTAMPTZ '2025-12-01 00:00:00+00') AS failed
FROM entries WHERE parsed
GROUP BY host

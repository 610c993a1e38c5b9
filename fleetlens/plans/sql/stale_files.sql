SELECT host, path, atime, epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00')::BIGINT - floor(epoch(atime))::BIGINT AS idle_s
FROM ({_files}) f
WHERE atime IS NOT NULL AND floor(epoch(atime))::BIGINT + 7776000 < epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00')::BIGINT

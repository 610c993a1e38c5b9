SELECT host, rank, ts, path, seq, message FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts DESC, seq DESC, path) AS rank
  FROM ({_failures}) f) t
WHERE rank <= 10

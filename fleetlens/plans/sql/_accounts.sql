SELECT host, name, uid, gid, gecos, home, shell, line FROM (
  SELECT host, f[1] AS name, try_cast(f[3] AS BIGINT) AS uid, try_cast(f[4] AS BIGINT) AS gid,
         f[5] AS gecos, f[6] AS home, f[7] AS shell, line,
         row_number() OVER (PARTITION BY host, f[1] ORDER BY path, line_no) AS rn
  FROM (SELECT *, string_split(line, ':') AS f FROM ({_clean}) c WHERE source = 'passwd') s
  WHERE len(f) = 7
) t WHERE rn = 1

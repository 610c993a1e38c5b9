SELECT host, name, gid, members FROM (
  SELECT host, f[1] AS name, try_cast(f[3] AS BIGINT) AS gid,
         list_filter(string_split(f[4], ','), lambda x: x <> '') AS members,
         row_number() OVER (PARTITION BY host, f[1] ORDER BY path, line_no) AS rn
  FROM (SELECT *, string_split(line, ':') AS f FROM ({_clean}) c WHERE source = 'group') s
  WHERE len(f) = 4
) t WHERE rn = 1

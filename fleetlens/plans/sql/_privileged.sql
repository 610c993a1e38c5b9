WITH g AS (
  SELECT host, name, members FROM (
    SELECT host, f[1] AS name,
           list_filter(string_split(f[4], ','), lambda x: x <> '') AS members,
           row_number() OVER (PARTITION BY host, f[1] ORDER BY path, line_no) AS rn
    FROM (SELECT *, string_split(line, ':') AS f FROM ({_clean}) c WHERE source = 'group') s
    WHERE len(f) = 4) t WHERE rn = 1
), m AS (SELECT DISTINCT host, name AS group_name, unnest(members) AS member FROM g
         WHERE name IN ('sudo', 'wheel', 'admin'))
SELECT m.host, m.group_name, m.member,
       EXISTS (SELECT 1 FROM ({_accounts}) a WHERE a.host = m.host AND a.name = m.member) AS has_account
FROM m

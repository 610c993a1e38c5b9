WITH req AS (SELECT host, seq, any_value(args)[1] AS arg FROM admin_commands WHERE command = 'goto'
             GROUP BY host, seq),
dirs AS (SELECT DISTINCT host, path FROM file_stats WHERE kind = 'dir'),
hits AS (
  SELECT DISTINCT r.host, r.seq, r.arg, d.path FROM req r JOIN dirs d ON d.host = r.host
  WHERE r.arg IS NOT NULL AND CASE
    WHEN contains(r.arg, '@') THEN
      regexp_matches(d.path, '^/srv/[^/]+/msg/[^/]+$')
      AND starts_with(split_part(d.path, '/', 3), regexp_extract(r.arg, '^[^@]*@(.*)$', 1))
      AND ends_with(split_part(d.path, '/', 5), regexp_extract(r.arg, '^(.*)@[^@]*$', 1))
    ELSE regexp_matches(d.path, '^/srv/[^/]+/web/app$') AND starts_with(split_part(d.path, '/', 3), r.arg) END)
SELECT *, count(*) OVER (PARTITION BY host, seq) AS match_count FROM hits

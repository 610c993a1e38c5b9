WITH ch AS (SELECT host, seq, any_value(command) AS command, any_value(args) AS args FROM admin_commands
            WHERE command IN ('host_create', 'host_delete') GROUP BY host, seq),
last AS (SELECT host, args[1] AS name, arg_max(struct_pack(c := command, a := args), seq) AS l
         FROM ch WHERE args[1] IS NOT NULL GROUP BY host, args[1])
SELECT t.host, t.name, t.alias, t.hostname, t.port, t.user_name, t.identity_file, t.options
FROM ({_targets}) t WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.host = t.host AND last.name = t.name)
UNION ALL
SELECT host, name, name AS alias, l.a[2] AS hostname,
  CASE WHEN l.a[3] IS NULL THEN 22 ELSE try_cast(l.a[3] AS BIGINT) END AS port,
  coalesce(l.a[4], 'root') AS user_name, coalesce(l.a[5], '~/.ssh/keys/default') AS identity_file,
  MAP {}::MAP(VARCHAR, VARCHAR) AS options
FROM last WHERE l.c = 'host_create'

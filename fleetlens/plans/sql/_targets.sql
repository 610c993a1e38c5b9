-- Saved targets: one row per (host, name), last directive wins.
WITH d AS (
  SELECT host, string_split(path, '/')[-1] AS name, line_no,
         lower(regexp_extract_all(line, '[^ \t\n\r\f]+')[1]) AS directive,
         nullif(regexp_replace(regexp_extract(line, '^[ \t]*[^ \t]+[ \t]+(.*)$', 1), '[ \t]+$', ''), '') AS value
  FROM ({_clean}) c
  WHERE source = 'ssh_host' AND starts_with(path, '/root/.ssh/hosts/')
    AND NOT starts_with(string_split(path, '/')[-1], '.')
), last AS (
  SELECT host, name, directive, arg_max(struct_pack(v := value), line_no).v AS value FROM d GROUP BY host, name, directive
), f AS (
  SELECT DISTINCT host, string_split(path, '/')[-1] AS name FROM captures
  WHERE source = 'ssh_host' AND starts_with(path, '/root/.ssh/hosts/')
    AND NOT starts_with(string_split(path, '/')[-1], '.')
)
SELECT host, name,
  coalesce(max(value) FILTER (WHERE directive = 'host'), name) AS alias,
  max(value) FILTER (WHERE directive = 'hostname') AS hostname,
  CASE WHEN bool_or(directive = 'port') THEN try_cast(max(value) FILTER (WHERE directive = 'port') AS BIGINT)
       ELSE 22 END AS port,
  coalesce(max(value) FILTER (WHERE directive = 'user'), 'root') AS user_name,
  max(value) FILTER (WHERE directive = 'identityfile') AS identity_file,
  coalesce(map_from_entries(list(struct_pack(k := directive, v := value))
    FILTER (WHERE directive NOT IN ('host', 'hostname', 'port', 'user', 'identityfile'))),
    MAP {}) AS options
FROM f LEFT JOIN last USING (host, name) GROUP BY host, name

SELECT t.host, t.name, t.alias,
  CASE WHEN e.alias IS NOT NULL THEN 'ephemeral' WHEN t.alias = 'github.com' THEN 'git_provider'
       ELSE 'regular' END AS kind,
  CASE WHEN p.probed_at IS NULL THEN 'UNTESTED'
       WHEN e.alias IS NULL AND t.alias <> 'github.com' THEN CASE WHEN p.exit_code = 0 THEN 'OK' ELSE 'FAILED' END
       WHEN coalesce(contains(p.output, 'successfully authenticated') OR contains(p.output, 'Hi')
                     OR contains(p.output, 'Permission denied (publickey)'), false) THEN 'OK'
       WHEN e.alias IS NOT NULL THEN 'OFFLINE' ELSE 'FAILED' END AS status,
  p.exit_code, p.probed_at
FROM ({_targets}) t
LEFT JOIN (SELECT host, name, probed_at, exit_code, output FROM (
             SELECT *, row_number() OVER (PARTITION BY host, name
                                          ORDER BY probed_at DESC, exit_code DESC, output DESC) AS rn
             FROM probe_results) x WHERE rn = 1) p ON p.host = t.host AND p.name = t.name
LEFT JOIN (SELECT DISTINCT host, name AS alias FROM ({_rosters}) r WHERE kind = 'ephemeral') e
  ON e.host = t.host AND e.alias = t.alias
WHERE t.name <> 'config'

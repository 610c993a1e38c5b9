SELECT r.host, r.seq, r.target, coalesce(c.host_class, '3.0') AS host_class,
  CASE WHEN regexp_matches(split_part(coalesce(c.host_class, '3.0'), '.', 1), '^[0-9]+$')
            AND try_cast(split_part(coalesce(c.host_class, '3.0'), '.', 1) AS DECIMAL(38, 0)) >= 4 THEN 'refused'
       WHEN NOT EXISTS (SELECT 1 FROM ({_targets}) t WHERE t.host = r.host AND t.alias = r.target) THEN 'unknown_host'
       ELSE 'allowed' END AS verdict
FROM (SELECT host, seq, trim(any_value(args)[1], ' ') AS target FROM admin_commands
      WHERE command = 'sync' GROUP BY host, seq) r
LEFT JOIN ({_classes}) c ON c.host = r.host AND c.name = r.target

SELECT t.host, t.name, t.alias, t.hostname, t.port, t.user_name, t.identity_file,
       coalesce(c.host_class, '3.0') AS host_class
FROM ({_targets}) t LEFT JOIN ({_classes}) c ON c.host = t.host AND c.name = t.name

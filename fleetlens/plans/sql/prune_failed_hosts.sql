SELECT t.host, t.name, t.alias, t.hostname, t.port, t.user_name, t.identity_file
FROM ({_targets}) t
WHERE NOT EXISTS (SELECT 1 FROM ({_classified}) c WHERE c.host = t.host AND c.name = t.name
                  AND c.status = 'FAILED')

SELECT host, 'permission_drift' AS finding, path AS subject FROM ({_drifted}) a
UNION SELECT host, 'stale_accounts', name FROM ({_stale}) a
UNION SELECT host, 'unblocked_attackers', address FROM ({_unblocked}) a
UNION SELECT unnest(host_list), 'shared_keys', fingerprint FROM ({_sharedkeys}) a
UNION SELECT host, 'upgradable_packages', name FROM ({_upgradable}) a
UNION SELECT host, 'filter_services', name FROM ({_services}) a
  WHERE (backend = 'systemd' AND state = 'failed') OR (backend = 'launchd' AND exit_status NOT IN ('0', '-'))
UNION SELECT host, 'privileged_members', member FROM ({_privileged}) a WHERE NOT has_account
UNION SELECT host, 'dkim_publication_check', dns_name FROM ({_published}) a WHERE status <> 'match'

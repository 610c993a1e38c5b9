SELECT host, backend, name, state, exit_status FROM ({_services}) s
WHERE (backend = 'systemd' AND sub = 'running') OR (backend = 'openrc' AND state = 'started')
   OR (backend = 'launchd' AND pid IS NOT NULL)

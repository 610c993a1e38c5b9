SELECT s.host, s.name, s.backend, p.os_family, p.arch
FROM ({_services}) s LEFT JOIN ({_platforms}) p ON p.host = s.host
WHERE coalesce((s.backend = 'systemd' AND s.state = 'failed')
               OR (s.backend = 'launchd' AND s.exit_status NOT IN ('0', '-')), false)

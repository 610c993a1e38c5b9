SELECT s.proto, s.port, count(DISTINCT host) AS hosts, list_sort(list_distinct(list(host))) AS host_list
FROM (SELECT host, unnest(sockets) AS s FROM machines) x
WHERE s.state IN ('LISTEN', 'UNCONN') AND s.address NOT IN ('127.0.0.1', '[::1]')
  AND NOT starts_with(s.address, '127.')
GROUP BY s.proto, s.port

SELECT host, 'n' || coalesce(right(replace(
  (SELECT i.mac FROM (SELECT unnest(interfaces) AS i) x
    WHERE starts_with(i.iface, 'e') AND i.mac IS NOT NULL ORDER BY i.iface LIMIT 1), ':', ''), 5), '') AS short_id
FROM machines

SELECT alias, list_sort(list_distinct(list(lower(coalesce(hostname, alias)) || ':' || CAST(coalesce(port, 22) AS VARCHAR)))) AS endpoints,
       count(DISTINCT host) AS admins
FROM ({_targets}) t WHERE name <> 'config'
GROUP BY alias HAVING count(DISTINCT lower(coalesce(hostname, alias)) || ':' || CAST(coalesce(port, 22) AS VARCHAR)) >= 2

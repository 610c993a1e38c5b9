SELECT backend, name, list_sort(list_distinct(list(version) FILTER (WHERE version IS NOT NULL))) AS versions,
       count(DISTINCT host) AS hosts
FROM ({_packages}) p WHERE installed
GROUP BY backend, name HAVING count(DISTINCT version) >= 2

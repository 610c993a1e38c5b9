SELECT name, list_sort(list_distinct(list(uid))) AS uids, count(DISTINCT host) AS hosts
FROM ({_accounts}) a WHERE uid IS NOT NULL
GROUP BY name HAVING count(DISTINCT uid) >= 2

SELECT host, count(*) AS total, count(*) FILTER (WHERE status = 'OK') AS successful,
  count(*) FILTER (WHERE status = 'OK' AND kind IN ('ephemeral', 'git_provider')) AS special,
  count(*) FILTER (WHERE status = 'OFFLINE') AS offline,
  count(*) FILTER (WHERE status = 'FAILED') AS failed,
  count(*) FILTER (WHERE status = 'UNTESTED') AS untested,
  coalesce(list_sort(list(name) FILTER (WHERE status = 'FAILED')), []) AS failed_names,
  coalesce(list_sort(list(name) FILTER (WHERE status = 'OFFLINE')), []) AS offline_names,
  count(*) FILTER (WHERE status = 'FAILED') = 0 AS passed
FROM ({_classified}) c GROUP BY host

SELECT DISTINCT host, pid, user_name, cpu_pct, rss_kb, cmd FROM processes
WHERE (regexp_matches(user_name, 'nginx') OR regexp_matches(CAST(pid AS VARCHAR), 'nginx')
       OR regexp_matches(cmd, 'nginx'))
  AND NOT contains(cmd, 'grep')

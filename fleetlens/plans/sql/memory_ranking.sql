SELECT host, pid, row_number() OVER (PARTITION BY host ORDER BY rss_kb, pid) AS rank,
       rss_kb, user_name, cmd
FROM (SELECT DISTINCT * FROM processes) p WHERE rss_kb > 0

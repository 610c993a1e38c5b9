SELECT host, rank, pid, user_name, cpu_pct, cmd FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY cpu_pct DESC, pid) AS rank
  FROM (SELECT DISTINCT * FROM processes) p
) t WHERE rank <= 19

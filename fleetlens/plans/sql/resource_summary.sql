SELECT host, uptime_s, load1,
  CASE WHEN mem_total_kb <> 0 THEN 100.0 * mem_used_kb / mem_total_kb END AS mem_used_pct,
  temp_milli_c / 1000.0 AS temp_c,
  (SELECT CASE WHEN f.size_kb > 0 THEN 100.0 * f.used_kb / f.size_kb END
     FROM (SELECT unnest(filesystems) AS f) x WHERE f.mount = '/' LIMIT 1) AS root_used_pct,
  (SELECT sum(f.size_kb) FROM (SELECT unnest(filesystems) AS f) x
     WHERE coalesce(f.fstype <> 'tmpfs', true)) AS disk_size_kb,
  (SELECT sum(f.used_kb) FROM (SELECT unnest(filesystems) AS f) x
     WHERE coalesce(f.fstype <> 'tmpfs', true)) AS disk_used_kb
FROM machines

SELECT host, CAST(coalesce(ts, collected_at) AS DATE) AS day, source,
       count(*) AS entries, count(*) FILTER (WHERE NOT parsed) AS unparsed,
       sum(copies - 1) AS repeats
FROM ({_entries}) e GROUP BY 1, 2, 3

SELECT address, rank, failures, hosts, first_seen, last_seen FROM (
  SELECT address, count(*) AS failures, count(DISTINCT host) AS hosts,
         min(ts) AS first_seen, max(ts) AS last_seen,
         row_number() OVER (ORDER BY count(*) DESC, address) AS rank
  FROM ({_failures}) f WHERE address IS NOT NULL GROUP BY address) t
WHERE rank <= 100

WITH f AS (SELECT address, count(*) AS failures, count(DISTINCT host) AS ssh_hosts,
                  min(ts) AS first_failure
           FROM ({_failures}) x WHERE address IS NOT NULL GROUP BY address),
w AS (
  SELECT nullif(regexp_extract(message, '^([^ \t]+)', 1), '') AS address, host, ts,
         regexp_extract(message, '^[^"]*"[^"]*"[ \t]+([0-9]{3})', 1) AS status
  FROM ({_entries}) e WHERE parsed AND source = 'web_access'),
g AS (SELECT address, count(*) AS requests, count(DISTINCT host) AS web_hosts,
             count(*) FILTER (WHERE starts_with(status, '4') OR starts_with(status, '5')) AS error_requests,
             min(ts) AS first_request
      FROM w WHERE address IS NOT NULL GROUP BY address)
SELECT f.address, f.failures, f.ssh_hosts, g.requests, g.web_hosts, g.error_requests,
       f.first_failure, g.first_request
FROM f JOIN g ON g.address = f.address

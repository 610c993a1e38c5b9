WITH txt AS (SELECT DISTINCT lower(regexp_replace(name, '\.$', '')) AS n,
                    regexp_replace(value, '["  \t]', '', 'g') AS pub
             FROM dns_records WHERE rtype = 'TXT')
SELECT r.host, r.domain, r.selector, r.dns_name,
  CASE WHEN bool_or(t.pub = r.value) THEN 'match' WHEN count(t.pub) > 0 THEN 'mismatch' ELSE 'unpublished' END AS status
FROM ({_dkimrec}) r LEFT JOIN txt t ON t.n = lower(regexp_replace(r.dns_name, '\.$', ''))
GROUP BY r.host, r.domain, r.selector, r.dns_name

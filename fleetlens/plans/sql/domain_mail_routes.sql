WITH recs AS (SELECT DISTINCT lower(regexp_replace(name, '\.$', '')) AS name, rtype, value FROM dns_records),
dom AS (SELECT DISTINCT lower(vhost) AS domain FROM ({_vhosts}) v WHERE contains(vhost, '.')),
a AS (SELECT name, value FROM recs WHERE rtype = 'A'),
mx AS (SELECT DISTINCT name AS domain,
              lower(regexp_replace(regexp_extract_all(value, '[^ \t\n\r\f]+')[2], '\.$', '')) AS mx
       FROM recs WHERE rtype = 'MX' AND regexp_extract_all(value, '[^ \t\n\r\f]+')[2] IS NOT NULL),
ptr AS (SELECT DISTINCT name AS address, regexp_replace(value, '\.$', '') AS ptr FROM recs WHERE rtype = 'PTR')
SELECT DISTINCT d.domain,
  coalesce((SELECT list_sort(list_distinct(list(value))) FROM a WHERE a.name = d.domain), []) AS a_records,
  m.mx, ad.value AS address, p.ptr
FROM dom d LEFT JOIN mx m ON m.domain = d.domain
LEFT JOIN a ad ON ad.name = m.mx
LEFT JOIN ptr p ON p.address = ad.value

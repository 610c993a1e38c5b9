WITH t AS ({_dkimtables}),
req AS (SELECT DISTINCT host, any_value(args)[1] AS domain FROM admin_commands WHERE command = 'dkim_delete'
        GROUP BY host, seq)
SELECT host, tbl, k, v FROM t
WHERE NOT EXISTS (SELECT 1 FROM req r WHERE r.host = t.host AND (
  (t.tbl = 'key' AND split_part(t.v, ':', 1) = r.domain)
  OR (t.tbl = 'signing' AND t.k = '*@' || r.domain)
  OR (t.tbl = 'trusted' AND (t.k = r.domain OR t.k = '*.' || r.domain))))

WITH t AS ({_dkimtables}),
req AS (SELECT c.host, c.seq, c.args[1] AS domain, coalesce(c.args[2], 'mail') AS selector
        FROM (SELECT host, seq, any_value(args) AS args FROM admin_commands WHERE command = 'dkim_add'
              GROUP BY host, seq) c
        WHERE c.host IN (SELECT host FROM captures
          WHERE source IN ('dkim_keytable', 'dkim_signingtable', 'dkim_trustedhosts')) AND c.args[1] IS NOT NULL),
wanted AS (
  SELECT DISTINCT host, 'key' AS tbl, selector || '._domainkey.' || domain AS k,
         domain || ':' || selector || ':/etc/opendkim/keys/' || domain || '/' || selector || '.private' AS v FROM req
  UNION
  SELECT host, 'signing', '*@' || domain, arg_min(selector || '._domainkey.' || domain, seq) FROM req GROUP BY host, domain
  UNION
  SELECT DISTINCT host, 'trusted', domain, NULL FROM req
  UNION
  SELECT DISTINCT host, 'trusted', '*.' || domain, NULL FROM req)
SELECT host, tbl, k, v FROM t
UNION
SELECT host, tbl, k, v FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.host = w.host AND t.tbl = w.tbl AND t.k = w.k)

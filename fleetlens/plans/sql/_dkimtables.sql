SELECT DISTINCT host,
  CASE source WHEN 'dkim_keytable' THEN 'key' WHEN 'dkim_signingtable' THEN 'signing' ELSE 'trusted' END AS tbl,
  regexp_extract_all(line, '[^ \t\n\r\f]+')[1] AS k,
  CASE WHEN source <> 'dkim_trustedhosts' THEN regexp_extract_all(line, '[^ \t\n\r\f]+')[2] END AS v
FROM ({_clean}) c WHERE source IN ('dkim_keytable', 'dkim_signingtable', 'dkim_trustedhosts')

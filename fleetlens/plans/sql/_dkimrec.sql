SELECT host, domain, selector,
  CASE WHEN first_tok = selector || '._domainkey' THEN first_tok || '.' || domain ELSE first_tok END AS dns_name,
  regexp_replace(array_to_string(regexp_extract_all(content, '"([^"]*)"', 1), ''), '[ \t]', '', 'g') AS value
FROM (SELECT host, content,
             regexp_extract(path, '^/etc/opendkim/keys/([^/]+)/([^/]+)\.txt$', 1) AS domain,
             regexp_extract(path, '^/etc/opendkim/keys/([^/]+)/([^/]+)\.txt$', 2) AS selector,
             regexp_extract_all(content, '[^ \t\n\r\f]+')[1] AS first_tok
      FROM (SELECT host, path, any_value(content) AS content FROM captures WHERE source = 'dkim_txt'
            GROUP BY host, path) c
      WHERE content IS NOT NULL AND regexp_matches(path, '^/etc/opendkim/keys/([^/]+)/([^/]+)\.txt$')) x
WHERE NOT contains(domain, '.deleted.')

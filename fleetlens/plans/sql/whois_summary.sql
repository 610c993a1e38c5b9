SELECT host, path AS domain, line_no,
       regexp_extract(line, '^(Registrar|Registrar Name|Name Server|DNSSEC):', 1) AS field,
       trim(regexp_extract(line, '^(?:Registrar|Registrar Name|Name Server|DNSSEC):(.*)$', 1), ' ' || chr(9) || chr(13) || chr(10)) AS value
FROM ({_lines}) l
WHERE source = 'whois' AND regexp_matches(line, '^(Registrar|Registrar Name|Name Server|DNSSEC):')

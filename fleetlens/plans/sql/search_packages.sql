SELECT host, name, version, description, row_number() OVER (PARTITION BY host ORDER BY name) AS rank
FROM ({_packages}) p WHERE installed AND regexp_matches(name, '(?i)amber')

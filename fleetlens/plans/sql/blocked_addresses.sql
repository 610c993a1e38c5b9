SELECT DISTINCT host, address FROM (
  SELECT host, trim(unnest(string_split(regexp_extract(content, 'elements = \{([^}]*)\}', 1), ',')),
                    ' ' || chr(9) || chr(13) || chr(10)) AS address
  FROM (SELECT host, path, any_value(content) AS content FROM captures WHERE source = 'nft'
        GROUP BY host, path) c
  WHERE regexp_matches(content, 'elements = \{([^}]*)\}')
) t WHERE address <> ''

WITH blocked AS (
  SELECT host, address FROM ({_dropped}) d
  UNION
  SELECT DISTINCT host, address FROM (
    SELECT host, trim(unnest(string_split(regexp_extract(content, 'elements = \{([^}]*)\}', 1), ',')),
                      ' ' || chr(9) || chr(13) || chr(10)) AS address
    FROM (SELECT host, path, any_value(content) AS content FROM captures WHERE source = 'nft'
          GROUP BY host, path) c
    WHERE regexp_matches(content, 'elements = \{([^}]*)\}')) t WHERE address <> '')
SELECT f.host, f.address, count(*) AS failures, max(ts) AS last_seen
FROM ({_failures}) f
WHERE f.address IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM blocked b WHERE b.host = f.host AND b.address = f.address)
GROUP BY f.host, f.address HAVING count(*) >= 5

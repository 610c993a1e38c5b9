WITH k AS (
  SELECT host, split_part(path, '/', 5) AS domain, split_part(path, '/', 6) AS file, mtime
  FROM ({_files}) f
  WHERE kind = 'file' AND regexp_matches(path, '^/etc/opendkim/keys/[^/]+/[^/]+$')
    AND NOT contains(split_part(path, '/', 5), '.deleted.')),
cur AS (SELECT host, domain, regexp_extract(file, '^(.+)\.private$', 1) AS selector, mtime
        FROM k WHERE regexp_matches(file, '^(.+)\.private$')),
arc AS (SELECT host, domain, regexp_extract(file, '^(.+)\.private\.(\d{8}-\d{6})$', 1) AS selector,
               strptime(regexp_extract(file, '^(.+)\.private\.(\d{8}-\d{6})$', 2), '%Y%m%d-%H%M%S') AS stamp
        FROM k WHERE regexp_matches(file, '^(.+)\.private\.(\d{8}-\d{6})$'))
SELECT c.host, c.domain, c.selector, c.mtime AS key_mtime,
       CAST(floor((epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch(c.mtime)) / 86400) AS BIGINT) AS age_days,
       (SELECT count(*) FROM arc a WHERE a.host = c.host AND a.domain = c.domain AND a.selector = c.selector) AS rotations,
       (SELECT max(stamp) FROM arc a WHERE a.host = c.host AND a.domain = c.domain AND a.selector = c.selector)::TIMESTAMPTZ AS last_rotation,
       floor((epoch(TIMESTAMPTZ '2025-12-01 00:00:00+00') - epoch(c.mtime)) / 86400) >= 180 AS due
FROM cur c

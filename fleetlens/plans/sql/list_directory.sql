SELECT host, row_number() OVER (PARTITION BY host ORDER BY kind <> 'dir', name) AS rank,
       name, CASE WHEN kind = 'dir' THEN name || '/' ELSE name END AS display, kind, size
FROM (SELECT *, string_split(path, '/')[-1] AS name FROM ({_files}) f
      WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '/root/.ssh') x
WHERE NOT starts_with(name, '.')

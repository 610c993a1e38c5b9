SELECT DISTINCT host, split_part(path, '/', 3) AS vhost FROM file_stats
WHERE starts_with(path, '/srv/') AND split_part(path, '/', 3) <> '' AND NOT starts_with(split_part(path, '/', 3), '.')

SELECT host, path, size, mtime FROM ({_files}) f
WHERE kind = 'file' AND regexp_matches(string_split(path, '/')[-1], '(?i)index')

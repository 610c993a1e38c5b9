SELECT host, path, size, mtime FROM ({_files}) f WHERE kind = 'file' AND starts_with(path, '/srv/')

SELECT host, string_split(path, '/')[-1] AS name, line_no,
       regexp_extract_all(line, '[^ \t\n\r\f]+')[2] AS value
FROM ({_lines}) l WHERE source = 'ssh_host'

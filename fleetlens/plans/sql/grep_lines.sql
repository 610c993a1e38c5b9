SELECT host, path, line_no, line FROM ({_lines}) l WHERE regexp_matches(line, 'Failed|denied')

SELECT host, path, line_no, line FROM ({_lines}) l
WHERE starts_with(path, 'cmd:')
  AND NOT contains(line, 'bash: cannot set terminal process group')
  AND NOT contains(line, 'bash: no job control in this shell')

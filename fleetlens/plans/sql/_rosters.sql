SELECT host, CASE WHEN path = '/root/.ssh/hosts/.class' THEN 'class' ELSE 'ephemeral' END AS kind,
  line_no,
  CASE WHEN path = '/root/.ssh/hosts/.class' THEN regexp_extract_all(t, '[^ \t\n\r\f]+')[1]
       ELSE trim(t, ' ' || chr(9)) END AS name,
  CASE WHEN path = '/root/.ssh/hosts/.class' THEN regexp_extract_all(t, '[^ \t\n\r\f]+')[2] END AS host_class
FROM (SELECT *, regexp_replace(line, '\r$', '') AS t FROM ({_lines}) l
      WHERE path IN ('/root/.ssh/hosts/.class', '/root/.ssh/hosts/.ephemeral')) x
WHERE NOT regexp_matches(t, '^[ \t]*(#.*)?$')

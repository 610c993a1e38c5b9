SELECT m.host, p.path, 'missing' AS gap
FROM machines m, (SELECT unnest(['.bash_profile', '.bashrc', '.myrc', '.ssh', '.ssh/authorized_keys', '.ssh/config',
                                 '.ssh/hosts', '.ssh/hosts/.class', '.ssh/keys', '.ssh/mux']) AS path) p
WHERE NOT EXISTS (SELECT 1 FROM file_stats f WHERE f.host = m.host AND f.path = '/root/' || p.path)
UNION
SELECT DISTINCT host, '.bashrc', 'no_load_line' FROM captures c
WHERE path = '/root/.bashrc' AND content IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM captures c2 WHERE c2.host = c.host AND c2.path = '/root/.bashrc'
                  AND list_contains(list_transform(string_split(c2.content, chr(10)), lambda x: regexp_replace(x, '\r$', '')),
                                    '[[ -f ~/.sh/_shrc ]] && source ~/.sh/_shrc'))

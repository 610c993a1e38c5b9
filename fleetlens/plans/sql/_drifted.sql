WITH f AS ({_files}),
chroot AS (SELECT host, name, home FROM ({_accounts}) a WHERE starts_with(home, '/srv/backup/')),
checks AS (
  SELECT host, path, 'ssh' AS rule, CASE WHEN kind = 'dir' THEN '700' ELSE '600' END AS expected_mode, mode,
         NULL::VARCHAR AS expected_owner, owner
  FROM f WHERE regexp_matches(path, '(^|/)\.ssh(/|$)')
  UNION ALL
  SELECT host, path, 'dkim', CASE WHEN kind = 'dir' THEN '700' ELSE '600' END, mode, 'opendkim', owner
  FROM f WHERE regexp_matches(path, '^/etc/opendkim/keys/[^/]+(/.*)?$') AND NOT contains(path, '.deleted.')
  UNION ALL
  SELECT f.host, f.path, 'chroot_home', '755', f.mode, 'root', f.owner
  FROM f JOIN chroot c ON c.host = f.host AND c.home = f.path
  UNION ALL
  SELECT f.host, f.path, 'chroot_data', NULL, f.mode, c.name, f.owner
  FROM f JOIN chroot c ON c.host = f.host AND c.home || '/data' = f.path)
SELECT DISTINCT ON (host, path, rule) * FROM checks
WHERE (expected_mode IS NOT NULL AND ltrim(mode, '0') IS DISTINCT FROM ltrim(expected_mode, '0'))
   OR (expected_owner IS NOT NULL AND owner IS DISTINCT FROM expected_owner)

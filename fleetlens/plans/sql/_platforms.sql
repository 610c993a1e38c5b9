SELECT host, os_family, arch,
  CASE WHEN os_family = 'openwrt' THEN 'opkg' WHEN os_family = 'alpine' THEN 'apk'
       WHEN os_family IN ('manjaro', 'cachyos', 'arch') THEN 'pacman'
       WHEN os_family = 'macos' THEN 'brew' ELSE 'apt' END AS pkg_backend,
  CASE WHEN os_family = 'openwrt' THEN 'initd' WHEN os_family = 'alpine' THEN 'openrc'
       WHEN os_family = 'macos' THEN 'launchd' ELSE 'systemd' END AS svc_backend
FROM (
  SELECT host,
    CASE WHEN os_release IS NOT NULL THEN
           CASE WHEN os_id IN ('alpine', 'debian', 'ubuntu', 'cachyos', 'manjaro', 'arch', 'openwrt') THEN os_id
                WHEN coalesce(contains(id_like, 'debian'), false) THEN 'debian'
                WHEN coalesce(contains(id_like, 'arch'), false) THEN 'arch'
                WHEN os_id IS NOT NULL THEN os_id
                ELSE lower(uname_s) END
         WHEN has_openwrt_release THEN 'openwrt'
         WHEN uname_s = 'Darwin' THEN 'macos'
         ELSE lower(uname_s) END AS os_family,
    CASE uname_m WHEN 'amd64' THEN 'x86_64' WHEN 'aarch64' THEN 'arm64'
                 WHEN 'armv7l' THEN 'armv7' WHEN 'armhf' THEN 'armv7' ELSE uname_m END AS arch
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(os_release, '(?m)^ID=') THEN
        regexp_replace(regexp_extract(os_release, '(?m)^ID=([^\n]*)', 1), '["''\r]', '', 'g') END AS os_id,
      CASE WHEN regexp_matches(os_release, '(?m)^ID_LIKE=') THEN
        regexp_replace(regexp_extract(os_release, '(?m)^ID_LIKE=([^\n]*)', 1), '["''\r]', '', 'g') END AS id_like
    FROM machines) m
) t

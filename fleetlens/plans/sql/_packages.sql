WITH rows AS (
  SELECT host, path, line_no,
    CASE WHEN is_dpkg THEN 'apt' WHEN is_apk OR is_pair OR is_opkg THEN source END AS backend,
    CASE WHEN is_dpkg THEN tk[2] WHEN is_apk THEN regexp_extract(line, apk_re, 1) WHEN is_pair OR is_opkg THEN tk[1] END AS name,
    CASE WHEN is_dpkg THEN tk[1] = 'ii' ELSE true END AS installed,
    CASE WHEN is_dpkg THEN tk[3] WHEN is_apk THEN regexp_extract(line, apk_re, 2) WHEN is_pair THEN tk[2] WHEN is_opkg THEN tk[3] END AS version,
    CASE WHEN is_dpkg THEN CASE WHEN len(tk) >= 5 THEN array_to_string(tk[5:], ' ') END
         WHEN is_apk THEN nullif(regexp_extract(line, apk_re, 3), '') END AS description
  FROM (
    SELECT *,
      source = 'dpkg' AND regexp_matches(line, '^[A-Za-z]{2}[ \t]+[^ \t]') AS is_dpkg,
      source = 'apk' AND regexp_matches(coalesce(tk[1], ''), '-[^-]+-[^-]+$') AND regexp_matches(line, apk_re) AS is_apk,
      source IN ('pacman', 'brew') AND len(tk) >= 2 AS is_pair,
      source = 'opkg' AND len(tk) >= 3 AND tk[2] = '-' AS is_opkg
    FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk,
                 '^([^ \t]+)-([^ \t-]+-[^ \t-]+)(?:[ \t]+-[ \t]+(.*))?$' AS apk_re
          FROM ({_clean}) c WHERE source IN ('dpkg', 'apk', 'pacman', 'brew', 'opkg')) a) b
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY host, name ORDER BY path, line_no) AS rn
                 FROM rows WHERE backend IS NOT NULL AND name IS NOT NULL) x WHERE rn = 1
), cand AS (
  SELECT host, name, candidate FROM (
    SELECT host, regexp_extract(line, up_re, 1) AS name, regexp_extract(line, up_re, 2) AS candidate,
           row_number() OVER (PARTITION BY host, regexp_extract(line, up_re, 1) ORDER BY path, line_no) AS rn
    FROM (SELECT *, '^([^/ \t]+)/[^ \t]+[ \t]+([^ \t]+)[ \t]+[^ \t]+[ \t]+\[upgradable from: [^\]]*\]' AS up_re
          FROM ({_clean}) c WHERE source = 'apt_upgradable') u
    WHERE regexp_matches(line, up_re)) y WHERE rn = 1
)
SELECT f.host, f.backend, f.name, f.installed, f.version, c.candidate, f.description
FROM firsts f LEFT JOIN cand c ON c.host = f.host AND c.name = f.name

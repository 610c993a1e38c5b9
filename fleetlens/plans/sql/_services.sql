SELECT host, backend, name, state, sub, exit_status, pid FROM (
  SELECT *, row_number() OVER (PARTITION BY host, name ORDER BY path, line_no) AS rn FROM (
    SELECT host, path, line_no,
      CASE WHEN is_sd THEN 'systemd' WHEN is_rc THEN 'openrc' WHEN is_ld THEN 'launchd' WHEN is_id THEN 'initd' END AS backend,
      CASE WHEN is_sd THEN left(st[1], length(st[1]) - 8) WHEN is_rc OR is_id THEN tk[1] WHEN is_ld THEN tk[3] END AS name,
      CASE WHEN is_sd THEN st[3] WHEN is_rc THEN regexp_extract(line, '\[[ \t]*([^ \t\]]*)[ \t]*\]', 1)
           WHEN is_ld THEN CASE WHEN tk[1] <> '-' AND try_cast(tk[1] AS BIGINT) IS NOT NULL THEN 'running' ELSE 'stopped' END END AS state,
      CASE WHEN is_sd THEN st[4] END AS sub,
      CASE WHEN is_ld THEN tk[2] END AS exit_status,
      CASE WHEN is_ld AND tk[1] <> '-' THEN try_cast(tk[1] AS BIGINT) END AS pid
    FROM (
      SELECT *,
        source = 'systemd_units' AND coalesce(ends_with(st[1], '.service'), false) AS is_sd,
        source = 'openrc_status' AND contains(line, '[') AND contains(line, ']') AS is_rc,
        source = 'launchd_list' AND line_no > 1 AND len(tk) >= 3 AS is_ld,
        source = 'initd' AND NOT coalesce(starts_with(tk[1], 'README'), true) AS is_id
      FROM (SELECT *, CASE WHEN tk[1] = '●' THEN tk[2:] ELSE tk END AS st FROM (
              SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM ({_clean}) c
              WHERE source IN ('systemd_units', 'openrc_status', 'launchd_list', 'initd')) a) b
    ) c WHERE backend IS NOT NULL AND name IS NOT NULL
  ) d
) e WHERE rn = 1

-- Typed log entries written independently for DuckDB: one row per distinct
-- (host, path, seq) whose line is neither null nor empty, with the earliest
-- arrival and the number of copies received.
SELECT host, path, seq, source, ts, tag, pid, unit, message,
       ts IS NOT NULL AS parsed, raw, collected_at, copies
FROM (
  SELECT host, path, seq, source, raw, collected_at, copies,
         ts_any AS ts,
         CASE WHEN ts_any IS NOT NULL THEN tag_any END AS tag,
         CASE WHEN ts_any IS NOT NULL THEN pid_any END AS pid,
         CASE WHEN ts_any IS NOT NULL THEN unit_any END AS unit,
         CASE WHEN ts_any IS NOT NULL THEN msg_any END AS message
  FROM (
    SELECT *,
      CASE
        WHEN source = 'journal' THEN try(make_timestamp(try_cast(json_extract_string(j, '$.__REALTIME_TIMESTAMP') AS BIGINT)))::TIMESTAMPTZ
        WHEN source = 'web_access' THEN try(make_timestamp(
             try_cast(regexp_extract(t, acc_re, 3) AS INT), list_position(months, lower(regexp_extract(t, acc_re, 2))),
             try_cast(regexp_extract(t, acc_re, 1) AS INT), try_cast(regexp_extract(t, acc_re, 4) AS INT),
             try_cast(regexp_extract(t, acc_re, 5) AS INT), try_cast(regexp_extract(t, acc_re, 6) AS DOUBLE))
             - (CASE WHEN regexp_extract(t, acc_re, 7) = '-' THEN -1 ELSE 1 END)
               * to_seconds(try_cast(regexp_extract(t, acc_re, 8) AS INT) * 3600 + try_cast(regexp_extract(t, acc_re, 9) AS INT) * 60))::TIMESTAMPTZ
        WHEN source = 'web_error' THEN try(make_timestamp(
             try_cast(regexp_extract(t, err_re, 1) AS INT), try_cast(regexp_extract(t, err_re, 2) AS INT),
             try_cast(regexp_extract(t, err_re, 3) AS INT), try_cast(regexp_extract(t, err_re, 4) AS INT),
             try_cast(regexp_extract(t, err_re, 5) AS INT), try_cast(regexp_extract(t, err_re, 6) AS DOUBLE)))::TIMESTAMPTZ
        WHEN source = 'php' THEN try(make_timestamp(
             try_cast(regexp_extract(t, php_re, 3) AS INT), list_position(months, lower(regexp_extract(t, php_re, 2))),
             try_cast(regexp_extract(t, php_re, 1) AS INT), try_cast(regexp_extract(t, php_re, 4) AS INT),
             try_cast(regexp_extract(t, php_re, 5) AS INT), try_cast(regexp_extract(t, php_re, 6) AS DOUBLE)))::TIMESTAMPTZ
        WHEN regexp_matches(t, rfc_re) THEN try_cast(regexp_extract(t, rfc_re, 1) AS TIMESTAMPTZ)
        WHEN classic_this IS NULL THEN NULL
        WHEN classic_this > collected_at + INTERVAL 1 DAY THEN classic_last
        ELSE classic_this
      END AS ts_any,
      CASE
        WHEN source = 'journal' THEN json_extract_string(j, '$.SYSLOG_IDENTIFIER')
        WHEN source IN ('web_access', 'web_error') THEN 'nginx'
        WHEN source = 'php' THEN 'php'
        WHEN regexp_matches(rest, rest_re) THEN regexp_extract(rest, rest_re, 1)
      END AS tag_any,
      CASE
        WHEN source = 'journal' THEN try_cast(json_extract_string(j, '$._PID') AS BIGINT)
        WHEN source = 'web_error' AND regexp_matches(t, errpid_re) THEN try_cast(regexp_extract(t, errpid_re, 1) AS BIGINT)
        WHEN source IN ('web_access', 'web_error', 'php') THEN NULL
        WHEN regexp_matches(rest, rest_re) THEN try_cast(nullif(regexp_extract(rest, rest_re, 2), '') AS BIGINT)
      END AS pid_any,
      CASE WHEN source = 'journal' THEN json_extract_string(j, '$._SYSTEMD_UNIT') END AS unit_any,
      CASE
        WHEN source = 'journal' THEN json_extract_string(j, '$.MESSAGE')
        WHEN source IN ('web_access', 'web_error', 'php') THEN t
        WHEN regexp_matches(rest, rest_re) THEN regexp_extract(rest, rest_re, 3)
      END AS msg_any
    FROM (
      SELECT *,
        try(make_timestamp(year(collected_at)::INT, list_position(months, lower(regexp_extract(t, cls_re, 1))),
             try_cast(regexp_extract(t, cls_re, 2) AS INT), try_cast(regexp_extract(t, cls_re, 3) AS INT),
             try_cast(regexp_extract(t, cls_re, 4) AS INT), try_cast(regexp_extract(t, cls_re, 5) AS DOUBLE)))::TIMESTAMPTZ AS classic_this,
        try(make_timestamp(year(collected_at)::INT - 1, list_position(months, lower(regexp_extract(t, cls_re, 1))),
             try_cast(regexp_extract(t, cls_re, 2) AS INT), try_cast(regexp_extract(t, cls_re, 3) AS INT),
             try_cast(regexp_extract(t, cls_re, 4) AS INT), try_cast(regexp_extract(t, cls_re, 5) AS DOUBLE)))::TIMESTAMPTZ AS classic_last,
        CASE WHEN regexp_matches(t, rfc_re) THEN regexp_extract(t, rfc_re, 2)
             WHEN regexp_matches(t, cls_re) THEN regexp_extract(t, cls_re, 6) END AS rest,
        CASE WHEN source = 'journal' AND json_valid(replace(t, chr(9), '\t')) THEN replace(t, chr(9), '\t') END AS j
      FROM (
        SELECT u.*, regexp_replace(line, '\r$', '') AS t, line AS raw,
          ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'] AS months,
          '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:[Zz]|[+-]\d{2}:\d{2}))(?:[ \t]+(.*))?$' AS rfc_re,
          '^([A-Za-z]{3})[ \t]+(\d{1,2})[ \t]+(\d{2}):(\d{2}):(\d{2})(?:[ \t]+(.*))?$' AS cls_re,
          '^[^ \t]+[ \t]+([^ \t\[:]+)(?:\[(\d+)\])?: (.*)$' AS rest_re,
          '^[^ \t]+[ \t]+[^ \t]+[ \t]+[^ \t]+[ \t]+\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\]' AS acc_re,
          '^(\d{4})/(\d{2})/(\d{2})[ \t]+(\d{2}):(\d{2}):(\d{2})(?:[ \t]|$)' AS err_re,
          '^[^ \t]+[ \t]+[^ \t]+[ \t]+\[[A-Za-z]+\][ \t]+(\d+)#' AS errpid_re,
          '^\[(\d{2})-([A-Za-z]{3})-(\d{4})[ \t]+(\d{2}):(\d{2}):(\d{2})[ \t]+[^\]]*\]' AS php_re
        FROM (
          SELECT host, path, seq, any_value(source) AS source, min(collected_at) AS collected_at,
                 any_value(line) AS line, count(*) AS copies
          FROM log_lines GROUP BY host, path, seq
        ) u
        WHERE line IS NOT NULL AND line <> ''
      ) a
    ) b
  ) c
) d

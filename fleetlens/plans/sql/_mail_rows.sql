SELECT host, path, seq, ts, rn,
  regexp_replace(regexp_replace(
    CASE WHEN contains(text, 'mail ') THEN regexp_replace(text, '(?s)mail .*warning: header Subject:', '') ELSE text END,
    '(?s) from .*\];', ''), '(?s)proto=.*$', '') AS cleaned,
  CASE WHEN regexp_matches(text, '(?s)warning: header Subject: (.*) from [^ \t]*\[[^\]]*\];')
       THEN regexp_extract(text, '(?s)warning: header Subject: (.*) from [^ \t]*\[[^\]]*\];', 1) END AS subject,
  CASE WHEN regexp_matches(text, 'from=<[^>]*>') THEN regexp_extract(text, 'from=<([^>]*)>', 1) END AS sender,
  CASE WHEN regexp_matches(text, 'to=<[^>]*>') THEN regexp_extract(text, 'to=<([^>]*)>', 1) END AS recipient
FROM (
  SELECT *, CASE WHEN source = 'journal' THEN message ELSE regexp_replace(raw, '\r$', '') END AS text,
         row_number() OVER (PARTITION BY host ORDER BY ts DESC NULLS LAST, seq DESC, path DESC) AS rn
  FROM ({_entries}) e) t
WHERE contains(text, 'warning: header Subject:')

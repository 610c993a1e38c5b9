WITH q AS (
  SELECT host, ts,
         regexp_extract(message, '^([0-9A-Fa-f]+): from=<([^>]*)>, size=([0-9]+), nrcpt=([0-9]+)', 1) AS queue_id,
         nullif(regexp_extract(message, '^([0-9A-Fa-f]+): from=<([^>]*)>, size=([0-9]+), nrcpt=([0-9]+)', 2), '') AS sender,
         CAST(regexp_extract(message, '^([0-9A-Fa-f]+): from=<([^>]*)>, size=([0-9]+), nrcpt=([0-9]+)', 3) AS BIGINT) AS size,
         CAST(regexp_extract(message, '^([0-9A-Fa-f]+): from=<([^>]*)>, size=([0-9]+), nrcpt=([0-9]+)', 4) AS BIGINT) AS nrcpt
  FROM ({_entries}) e
  WHERE parsed AND tag = 'postfix/qmgr'
    AND regexp_matches(message, '^([0-9A-Fa-f]+): from=<([^>]*)>, size=([0-9]+), nrcpt=([0-9]+)')),
m AS (SELECT host, queue_id, max(sender) AS sender, max(size) AS size, max(nrcpt) AS nrcpt,
             min(ts) AS ts
      FROM q GROUP BY host, queue_id)
SELECT host, sender, count(*) AS messages, sum(size) AS bytes, sum(nrcpt) AS recipients,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM m GROUP BY host, sender

-- Key lines parsed like ssh-keygen: type, fingerprint of the decoded blob, comment.
SELECT *, tk[1] AS key_type,
  CASE WHEN try(from_base64(tk[2])) IS NOT NULL
       THEN 'SHA256:' || rtrim(to_base64(unhex(sha256(from_base64(tk[2])))), '=') END AS fingerprint,
  nullif(regexp_extract(t, '^[ \t]*[^ \t]+[ \t]+[^ \t]+[ \t]+(.*?)[ \t]*$', 1), '') AS comment,
  t AS public_key
FROM (SELECT *, regexp_replace(kline, '\r$', '') AS t,
             regexp_extract_all(regexp_replace(kline, '\r$', ''), '[^ \t\n\r\f]+') AS tk FROM ({_keysrc}) s) x

WITH k AS (
  SELECT host, key_type, fingerprint FROM ({_keys}) a
  UNION ALL
  SELECT host, tk[1] AS key_type,
    CASE WHEN try(from_base64(tk[2])) IS NOT NULL
         THEN 'SHA256:' || rtrim(to_base64(unhex(sha256(from_base64(tk[2])))), '=') END AS fingerprint
  FROM (SELECT host, regexp_extract_all(line, '[^ \t\n\r\f]+') AS tk FROM ({_clean}) c
        WHERE source = 'authorized_keys') b)
SELECT fingerprint, arg_min(struct_pack(t := key_type), struct_pack(h := host, t := key_type)).t AS key_type,
       count(DISTINCT host) AS hosts, list_sort(list_distinct(list(host))) AS host_list
FROM k WHERE fingerprint IS NOT NULL GROUP BY fingerprint HAVING count(DISTINCT host) >= 2

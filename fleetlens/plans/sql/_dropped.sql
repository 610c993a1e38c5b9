SELECT host, line_no, address,
       row_number() OVER (PARTITION BY host ORDER BY
         try_cast(string_split(address, '.')[1] AS BIGINT) NULLS FIRST,
         try_cast(string_split(address, '.')[2] AS BIGINT) NULLS FIRST,
         try_cast(string_split(address, '.')[3] AS BIGINT) NULLS FIRST,
         try_cast(string_split(address, '.')[4] AS BIGINT) NULLS FIRST,
         len(string_split(address, '.')), line_no) AS rank
FROM (SELECT host, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+')[4] AS address
      FROM ({_lines}) l WHERE source = 'iptables' AND starts_with(line, 'DROP')) d

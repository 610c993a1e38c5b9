SELECT host, name, uid, line FROM ({_accounts}) a
WHERE uid BETWEEN 1000 AND 9998 AND regexp_matches(line, '(?:an)[,:]')

SELECT host, name, uid, gecos, home, shell FROM ({_accounts}) a WHERE uid BETWEEN 1000 AND 9998

SELECT a.host, a.name, a.uid, a.shell FROM ({_accounts}) a
WHERE a.uid BETWEEN 1000 AND 9998
  AND NOT EXISTS (SELECT 1 FROM login_history l WHERE l.host = a.host AND l.user_name = a.name)

SELECT host, rank, seq, login_at, user_name, tty, remote, logout_at FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY login_at DESC, seq DESC) AS rank
  FROM (SELECT DISTINCT * FROM login_history) l
) t WHERE rank <= 10

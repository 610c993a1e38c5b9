WITH c AS (SELECT host, seq, any_value(issued_at) AS issued_at, any_value(user_name) AS user_name,
                  any_value(command) AS command FROM admin_commands GROUP BY host, seq),
l AS (SELECT host, seq, any_value(login_at) AS login_at, any_value(logout_at) AS logout_at, any_value(user_name) AS user_name,
             any_value(tty) AS tty, any_value(remote) AS remote FROM login_history GROUP BY host, seq),
m AS (SELECT c.*, l.seq AS session_seq, l.login_at, l.tty, l.remote,
             count(l.seq) OVER (PARTITION BY c.host, c.seq) AS sessions,
             row_number() OVER (PARTITION BY c.host, c.seq ORDER BY l.login_at DESC, l.seq DESC) AS n
      FROM c LEFT JOIN l ON l.host = c.host AND l.user_name = c.user_name AND login_at <= issued_at
        AND (logout_at IS NULL OR logout_at >= issued_at))
SELECT host, seq, issued_at, user_name, command, sessions, session_seq, login_at, tty, remote FROM m WHERE n = 1

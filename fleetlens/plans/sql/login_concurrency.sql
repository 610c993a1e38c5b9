WITH s AS (SELECT DISTINCT host, seq, login_at, user_name, coalesce(logout_at, TIMESTAMPTZ '9999-01-01') AS logout_at
           FROM login_history WHERE logout_at IS NULL OR logout_at >= login_at),
u AS (SELECT host, user_name, login_at, logout_at FROM s UNION ALL SELECT host, NULL, login_at, logout_at FROM s),
p AS (SELECT a.host, a.user_name, a.login_at,
        (SELECT count(*) FROM u b WHERE b.host = a.host AND b.user_name IS NOT DISTINCT FROM a.user_name
           AND b.login_at <= a.login_at AND b.logout_at >= a.login_at) AS n
      FROM u a)
SELECT host, user_name, count(*) AS sessions, max(n) AS peak, arg_min(login_at, (-n, login_at)) AS peak_at
FROM p GROUP BY host, user_name

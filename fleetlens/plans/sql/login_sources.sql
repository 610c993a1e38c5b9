SELECT host, user_name AS "user", address, count(*) AS logins,
       list_sort(list_distinct(list(method))) AS methods,
       min(ts) AS first_login, max(ts) AS last_login
FROM ({_accepted}) a GROUP BY host, user_name, address

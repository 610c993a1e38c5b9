WITH a AS ({_accepted}),
first AS (SELECT host, address, min(ts) AS first_login,
                 list_sort(list_distinct(list(user_name))) AS users
          FROM a GROUP BY host, address)
SELECT first.host, first.address, first.first_login, first.users,
       count(*) AS failures_before, max(f.ts) AS last_failure
FROM first JOIN ({_failures}) f
  ON f.host = first.host AND f.address = first.address AND f.ts < first.first_login
GROUP BY first.host, first.address, first.first_login, first.users

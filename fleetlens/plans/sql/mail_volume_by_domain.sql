SELECT lower(string_split(recipient, '@')[-1]) AS domain, CAST(ts AS DATE) AS day,
       count(*) AS messages, count(DISTINCT sender) AS senders, count(DISTINCT host) AS hosts
FROM ({_mail_rows}) m WHERE recipient IS NOT NULL
GROUP BY 1, 2

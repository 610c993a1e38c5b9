SELECT *, nullif(regexp_extract(message, ' from ([^ \t]+)', 1), '') AS address,
          nullif(regexp_extract(message, 'for (?:invalid user )?([^ \t]+)', 1), '') AS user_name
FROM ({_entries}) e
WHERE parsed AND tag = 'sshd' AND contains(message, 'Failed password')

WITH ch AS (SELECT host, seq, any_value(command) AS command, any_value(args)[1] AS name FROM admin_commands
            WHERE command IN ('key_create', 'key_delete') GROUP BY host, seq),
start AS (SELECT DISTINCT host, name FROM ({_keys}) k),
w AS (SELECT ch.*, lag(command) OVER (PARTITION BY host, name ORDER BY seq) AS prev,
             EXISTS (SELECT 1 FROM start s WHERE s.host = ch.host AND s.name = ch.name) AS at_start
      FROM ch)
SELECT host, seq, command, name,
  CASE WHEN command = 'key_create' THEN CASE WHEN before THEN 254 ELSE 0 END
       ELSE CASE WHEN before THEN 0 ELSE 255 END END AS outcome,
  command = 'key_create' AS present_after
FROM (SELECT *, CASE WHEN prev IS NULL THEN at_start ELSE prev = 'key_create' END AS before FROM w) x

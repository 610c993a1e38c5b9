WITH base AS (SELECT host, address, count(*) AS b FROM ({_dropped}) d GROUP BY host, address),
ch AS (SELECT host, seq, any_value(args)[1] AS address,
              CASE WHEN any_value(command) = 'block' THEN 1 ELSE -1 END AS step
       FROM admin_commands WHERE command IN ('block', 'unblock') GROUP BY host, seq),
walk AS (SELECT ch.host, ch.address, ch.step, coalesce(base.b, 0) AS b,
                coalesce(base.b, 0) + sum(ch.step) OVER (PARTITION BY ch.host, ch.address ORDER BY ch.seq
                                                       ROWS UNBOUNDED PRECEDING) AS level
         FROM ch LEFT JOIN base ON base.host = ch.host AND base.address IS NOT DISTINCT FROM ch.address),
moved AS (SELECT host, address, any_value(b) + sum(step) - least(0, min(level)) AS rules
          FROM walk GROUP BY host, address)
SELECT host, address, rules FROM (
  SELECT host, address, rules FROM moved
  UNION ALL
  SELECT host, address, b FROM base
  WHERE NOT EXISTS (SELECT 1 FROM moved WHERE moved.host = base.host AND moved.address IS NOT DISTINCT FROM base.address)
) r WHERE rules >= 1

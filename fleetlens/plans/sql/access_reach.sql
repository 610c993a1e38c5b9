WITH RECURSIVE step AS (
  SELECT DISTINCT t.host AS a, m.host AS b FROM ({_targets}) t JOIN machines m
    ON lower(t.name) IN (lower(m.host), lower(split_part(m.host, '.', 1)))
    OR lower(t.hostname) IN (lower(m.host), lower(split_part(m.host, '.', 1)))
), walk(a, b, hops) AS (
  SELECT a, b, 1::BIGINT FROM step
  UNION
  SELECT walk.a, step.b, hops + 1 FROM walk JOIN step ON walk.b = step.a WHERE hops < 12
)
SELECT a AS host, b AS reached, min(hops) AS hops FROM walk WHERE a <> b GROUP BY a, b

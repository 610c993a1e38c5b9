WITH RECURSIVE p AS (SELECT DISTINCT host, pid, ppid, cmd FROM processes),
roots AS (SELECT DISTINCT m.host, s.unit, s.main_pid AS pid
          FROM machines m, unnest(m.services) AS u(s) WHERE s.main_pid IS NOT NULL AND s.main_pid <> 0),
walk(host, unit, pid, ppid, depth, cmd, seen) AS (
  SELECT r.host, r.unit, p.pid, p.ppid, 0, p.cmd, [p.pid]
  FROM roots r JOIN p ON p.host = r.host AND p.pid = r.pid
  UNION ALL
  SELECT w.host, w.unit, c.pid, c.ppid, w.depth + 1, c.cmd, list_append(w.seen, c.pid)
  FROM walk w JOIN p c ON c.host = w.host AND c.ppid = w.pid
  WHERE NOT list_contains(w.seen, c.pid))
SELECT host, unit, pid, arg_min(ppid, depth) AS ppid, min(depth) AS depth, arg_min(cmd, depth) AS cmd
FROM walk GROUP BY host, unit, pid

WITH f AS ({_files}),
src AS (SELECT substr(path, 11) AS rel_path, size, mtime FROM f
        WHERE host = 'gw-edge-00.fleet.example' AND kind = 'file' AND starts_with(path, '/root/.sh/')
          AND NOT regexp_matches(path, '(^|/)\.git(/|$)')),
tg AS (SELECT DISTINCT e.host, m.host AS target_host FROM ({_eligibility}) e
       JOIN machines m ON split_part(m.host, '.', 1) = e.target WHERE e.verdict <> 'refused')
SELECT tg.host, tg.target_host, s.rel_path,
  CASE WHEN t.path IS NULL THEN 'create' ELSE 'update' END AS action, s.size
FROM tg CROSS JOIN src s
LEFT JOIN f t ON t.host = tg.target_host AND t.path = '/root/.sh/' || s.rel_path
WHERE t.path IS NULL OR t.size IS DISTINCT FROM s.size OR t.mtime IS DISTINCT FROM s.mtime

-- Gaps of over 12 hours between a host's lines, or since its last one.
WITH l AS (SELECT host, collected_at AS silent_from,
                  lead(collected_at) OVER (PARTITION BY host ORDER BY collected_at) AS silent_until FROM log_lines)
SELECT host, silent_from, silent_until FROM l
WHERE coalesce(silent_until, (SELECT max(collected_at) FROM log_lines)) - silent_from > INTERVAL 12 HOUR
UNION ALL
SELECT DISTINCT host, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ FROM machines WHERE host NOT IN (SELECT host FROM log_lines)

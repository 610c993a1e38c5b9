SELECT host, source, count(*) AS late, max((epoch_us(collected_at) - epoch_us(ts)) // 1000000) AS max_delay_s
FROM ({_entries}) e
WHERE parsed AND epoch_us(collected_at) - epoch_us(ts) > 3600000000
GROUP BY host, source

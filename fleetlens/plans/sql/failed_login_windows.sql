SELECT host, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 1 HOUR AS window_end,
       count(*) AS failures
FROM ({_failures}) f GROUP BY 1, 2, 3

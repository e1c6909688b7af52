WITH a AS (SELECT coalesce((CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END), (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END)) AS aired, received_at FROM dailysongs),
d AS (SELECT CAST(aired AS DATE) AS play_date,
             CAST(floor((epoch_us(received_at) - epoch_us(aired)) / 1000000.0) AS BIGINT) AS delay
      FROM a WHERE aired IS NOT NULL)
SELECT play_date, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_deliveries,
       max(delay) AS max_delay_seconds
FROM d GROUP BY play_date

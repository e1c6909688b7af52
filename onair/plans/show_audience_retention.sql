WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
h AS (SELECT show_id, CAST(start_ts AS DATE) AS play_date, CAST(hour(start_ts) AS INTEGER) AS hr, avg(num_of_listeners) AS audience
      FROM k WHERE show_id IS NOT NULL AND start_ts IS NOT NULL AND num_of_listeners > 0 GROUP BY ALL),
d AS (SELECT show_id, play_date, min(hr) AS first_hour, max(hr) AS last_hour FROM h GROUP BY ALL)
SELECT show_id, play_date, first_hour, last_hour, f.audience AS first_audience, l.audience AS last_audience,
       l.audience / f.audience AS retention
FROM d JOIN h f USING (show_id, play_date) JOIN h l USING (show_id, play_date)
WHERE f.hr = first_hour AND l.hr = last_hour

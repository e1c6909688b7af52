WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
wk AS (SELECT song_id, CAST(date_trunc('week', start_ts) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS plays,
              CAST(avg(num_of_listeners) AS DOUBLE) AS avg_listeners
       FROM k WHERE song_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL),
prev AS (SELECT *, CASE WHEN lag(week_start) OVER (PARTITION BY song_id ORDER BY week_start) = week_start - INTERVAL 7 DAY
                        THEN lag(avg_listeners) OVER (PARTITION BY song_id ORDER BY week_start) END AS prev_avg_listeners
         FROM wk)
SELECT song_id, week_start, plays, avg_listeners, prev_avg_listeners, avg_listeners - prev_avg_listeners AS change FROM prev

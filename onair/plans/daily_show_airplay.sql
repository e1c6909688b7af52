WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept), daily AS (SELECT show_id, CAST(start_ts AS DATE) AS play_date, CAST(count(*) AS BIGINT) AS plays,
       CAST(coalesce(sum(num_of_listeners), 0) AS BIGINT) AS listeners, avg(num_of_listeners) AS avg_listeners,
       max(num_of_listeners) AS max_listeners
    FROM k WHERE start_ts IS NOT NULL GROUP BY ALL) SELECT * FROM daily

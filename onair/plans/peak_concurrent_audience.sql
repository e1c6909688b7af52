WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
p AS (SELECT start_ts, end_ts, num_of_listeners AS n FROM k WHERE start_ts < end_ts AND num_of_listeners > 0),
moments AS (SELECT DISTINCT start_ts AS moment FROM p UNION
            SELECT DISTINCT unnest(generate_series(date_trunc('day', start_ts), date_trunc('day', end_ts), INTERVAL 1 DAY)) FROM p),
change AS (SELECT moment, sum(n) AS n FROM (SELECT start_ts AS moment, n FROM p UNION ALL SELECT end_ts, -n FROM p
                                        UNION ALL SELECT moment, 0 FROM moments) GROUP BY moment),
level AS (SELECT moment, sum(n) OVER (ORDER BY moment) AS n FROM change)
SELECT CAST(moment AS DATE) AS play_date, CAST(n AS BIGINT) AS peak_listeners, moment AS peak_at FROM level WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1

WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
p AS (SELECT show_id, CAST(dayofweek(start_ts) + 1 AS INTEGER) AS week_day,
             CASE WHEN end_ts > start_ts THEN epoch(end_ts) - epoch(start_ts) ELSE 0 END AS secs
      FROM k WHERE show_id IS NOT NULL AND start_ts IS NOT NULL),
roster AS (SELECT DISTINCT show_id, week_day, presenter_id FROM show_presenter)
SELECT r.presenter_id, CAST(count(*) AS BIGINT) AS plays, CAST(sum(p.secs) AS BIGINT) AS airtime_seconds
FROM p JOIN roster r ON p.show_id = r.show_id AND p.week_day = r.week_day GROUP BY r.presenter_id

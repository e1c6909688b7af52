WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
p AS (SELECT show_id, CAST(dayofweek(start_ts) + 1 AS INTEGER) AS week_day,
             CASE WHEN end_ts > start_ts THEN epoch(end_ts) - epoch(start_ts) ELSE 0 END AS secs
      FROM k WHERE show_id IS NOT NULL AND start_ts IS NOT NULL),
slot AS (SELECT show_id, week_day, count(*) AS n, sum(secs) AS secs FROM p GROUP BY show_id, week_day),
hrs AS (SELECT show_id, max(e - s) AS h FROM (SELECT show_id, (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) AS s, (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) AS e FROM shows)
        WHERE s < e GROUP BY show_id),
roster AS (SELECT DISTINCT presenter_id, CAST(week_day AS INTEGER) AS week_day, show_id FROM show_presenter
           WHERE presenter_id IS NOT NULL AND show_id IS NOT NULL AND week_day BETWEEN 1 AND 7)
SELECT r.presenter_id, r.week_day, CAST(count(*) AS BIGINT) AS shows,
       CAST(coalesce(sum(h.h), 0) AS BIGINT) AS scheduled_seconds,
       CAST(coalesce(sum(sl.n), 0) AS BIGINT) AS plays, CAST(coalesce(sum(sl.secs), 0) AS BIGINT) AS aired_seconds
FROM roster r LEFT JOIN hrs h ON r.show_id = h.show_id
LEFT JOIN slot sl ON r.show_id = sl.show_id AND r.week_day = sl.week_day
GROUP BY r.presenter_id, r.week_day

-- Every publication counted anew from the rows received by its date.
WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(received_at AS DATE)), max(CAST(received_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM dailysongs),
known AS (SELECT day, p.*, row_number() OVER (PARTITION BY day, daily_song_id
              ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
          FROM days JOIN dailysongs p ON CAST(received_at AS DATE) <= day),
figures AS (SELECT day, show_id, CAST(start_ts AS DATE) AS play_date, count(*) AS plays, coalesce(sum(num_of_listeners), 0) AS listeners
            FROM (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts FROM known WHERE rn = 1)
            WHERE show_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL),
both_days AS (SELECT day, show_id, play_date, 0 AS old_plays, plays AS new_plays, 0 AS old_listeners, listeners AS new_listeners FROM figures
              UNION ALL SELECT day + 1, show_id, play_date, plays, 0, listeners, 0 FROM figures WHERE day < (SELECT max(day) FROM days))
SELECT day AS published_on, show_id, play_date, CAST(sum(old_plays) AS BIGINT) AS old_plays, CAST(sum(new_plays) AS BIGINT) AS new_plays,
       CAST(sum(old_listeners) AS BIGINT) AS old_listeners, CAST(sum(new_listeners) AS BIGINT) AS new_listeners
FROM both_days WHERE play_date < day GROUP BY ALL
HAVING sum(old_plays) <> sum(new_plays) OR sum(old_listeners) <> sum(new_listeners)

WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
g AS (SELECT song_id, start_ts, epoch(start_ts) AS t,
             epoch(start_ts) - lag(epoch(start_ts)) OVER (PARTITION BY song_id ORDER BY start_ts) AS gap,
             lag(start_ts) OVER (PARTITION BY song_id ORDER BY start_ts) AS prev
      FROM k WHERE song_id IS NOT NULL AND start_ts IS NOT NULL),
best AS (SELECT song_id, gap, prev FROM (
            SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY gap DESC NULLS LAST, prev) AS rn FROM g)
         WHERE rn = 1)
SELECT g.song_id, CAST(count(*) AS BIGINT) AS plays, min(g.start_ts) AS first_play, max(g.start_ts) AS last_play,
       CAST(any_value(b.gap) AS BIGINT) AS longest_gap_seconds, any_value(b.prev) AS gap_start
FROM g JOIN best b ON g.song_id = b.song_id
GROUP BY g.song_id

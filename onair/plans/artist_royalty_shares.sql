WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
credit AS (SELECT DISTINCT song_id, artist_id FROM artist_song WHERE song_id IS NOT NULL AND artist_id IS NOT NULL),
song AS (SELECT CAST(date_trunc('month', start_ts) AS DATE) AS month, song_id, count(*) AS plays,
                sum(date_diff('second', start_ts, end_ts) * num_of_listeners) AS weight
         FROM k WHERE start_ts < end_ts AND num_of_listeners > 0 GROUP BY ALL),
part AS (SELECT month, artist_id, plays,
                CAST(CAST(weight AS DOUBLE) / (SELECT count(*) FROM credit c WHERE c.song_id = song.song_id) AS DECIMAL(28,6)) AS part
         FROM song JOIN credit USING (song_id)),
a AS (SELECT month, artist_id, CAST(sum(plays) AS BIGINT) AS plays, CAST(sum(part) AS DOUBLE) AS listener_seconds FROM part GROUP BY ALL)
SELECT month, artist_id, plays, listener_seconds, listener_seconds / sum(listener_seconds) OVER (PARTITION BY month) AS share FROM a

WITH kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY daily_song_id
            ORDER BY received_at DESC, num_of_listeners DESC NULLS LAST, song_id ASC NULLS FIRST, show_id ASC NULLS FIRST, start_time ASC NULLS FIRST, end_time ASC NULLS FIRST) AS rn
        FROM dailysongs) WHERE rn = 1),
k AS (SELECT *, (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) AS start_ts, (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) AS end_ts FROM kept),
p AS (SELECT show_id, start_ts AS a, end_ts AS b FROM k WHERE start_ts < end_ts),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2023-07-31', INTERVAL 1 DAY)) AS DATE) AS day),
h AS (SELECT show_id, TRY_CAST(start_hour AS TIME) AS opens, TRY_CAST(end_hour AS TIME) AS closes FROM shows
      WHERE regexp_full_match(start_hour, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND regexp_full_match(end_hour, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
held AS (SELECT show_id, day + opens AS opens, day + closes AS closes FROM h JOIN days ON opens < closes
         WHERE EXISTS (SELECT 1 FROM show_presenter s WHERE s.show_id = h.show_id AND s.week_day = dayofweek(day) + 1)),
-- Silence begins when a broadcast opens or a play ends, unless another play is on air, and lasts until the next play.
moments AS (SELECT show_id, opens, closes, opens AS m FROM held
            UNION SELECT show_id, opens, closes, b FROM held JOIN p USING (show_id) WHERE b > opens AND b < closes),
quiet AS (SELECT * FROM moments q WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.show_id = q.show_id AND a <= m AND b > m)),
ended AS (SELECT q.show_id, m, least(closes, min(a)) AS until FROM quiet q LEFT JOIN p ON p.show_id = q.show_id AND a > m AND a < closes GROUP BY q.show_id, m, closes)
SELECT show_id, m AS silent_from, until AS silent_until, CAST(date_diff('second', m, until) AS BIGINT) AS seconds FROM ended

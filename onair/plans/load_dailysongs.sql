SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'start_time' AS column_name, 'type_fit' AS rule FROM dailysongs WHERE start_time IS NOT NULL AND (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) IS NULL
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'end_time' AS column_name, 'type_fit' AS rule FROM dailysongs WHERE end_time IS NOT NULL AND (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END) IS NULL
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'daily_song_id' AS column_name, 'primary_key' AS rule FROM dailysongs WHERE daily_song_id IN (SELECT daily_song_id FROM dailysongs GROUP BY daily_song_id HAVING count(*) > 1)
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'song_id' AS column_name, 'foreign_key' AS rule FROM dailysongs WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs WHERE song_id IS NOT NULL)
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'show_id' AS column_name, 'foreign_key' AS rule FROM dailysongs WHERE show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, 'num_of_listeners' AS column_name, 'numeric_range' AS rule FROM dailysongs WHERE num_of_listeners <= 0
UNION ALL
SELECT CAST(daily_song_id AS BIGINT) AS row_key, CAST(NULL AS BIGINT) AS row_key2, CAST(NULL AS VARCHAR) AS column_name, 'play_interval' AS rule FROM dailysongs WHERE (CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(start_time, '%Y-%m-%d %H:%M') END) >= (CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(end_time, '%Y-%m-%d %H:%M') END)

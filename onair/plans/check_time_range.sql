SELECT 'albums' AS table_name, album_id AS row_key, 'total_duration' AS column_name, (CASE WHEN regexp_full_match(total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(total_duration, 7, 2) AS INTEGER) END) AS seconds FROM albums WHERE NOT ((CASE WHEN regexp_full_match(total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(total_duration, 7, 2) AS INTEGER) END) > 600 AND (CASE WHEN regexp_full_match(total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(total_duration, 7, 2) AS INTEGER) END) < 7200)
UNION ALL
SELECT 'songs' AS table_name, song_id AS row_key, 'duration' AS column_name, (CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) AS seconds FROM songs WHERE NOT ((CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) > 60 AND (CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) < 600)
UNION ALL
SELECT 'shows' AS table_name, show_id AS row_key, 'start_hour' AS column_name, (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) AS seconds FROM shows WHERE NOT ((CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) > 0 AND (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) < 86399)
UNION ALL
SELECT 'shows' AS table_name, show_id AS row_key, 'end_hour' AS column_name, (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) AS seconds FROM shows WHERE NOT ((CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) > 0 AND (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) < 86399)

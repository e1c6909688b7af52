WITH per AS (SELECT album_id, count(*) AS songs_found, sum((CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END)) AS songs_seconds,
                    count(*) FILTER (WHERE (CASE WHEN regexp_full_match(duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(duration, 7, 2) AS INTEGER) END) IS NULL) AS unreadable_songs
             FROM songs WHERE album_id IS NOT NULL GROUP BY album_id),
j AS (SELECT a.album_id, CAST((CASE WHEN regexp_full_match(a.total_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(a.total_duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(a.total_duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(a.total_duration, 7, 2) AS INTEGER) END) AS BIGINT) AS total_seconds,
             CAST(p.songs_seconds AS BIGINT) AS songs_seconds, CAST(a.num_of_songs AS BIGINT) AS num_of_songs,
             CAST(coalesce(p.songs_found, 0) AS BIGINT) AS songs_found,
             CAST(coalesce(p.unreadable_songs, 0) AS BIGINT) AS unreadable_songs
      FROM albums a LEFT JOIN per p ON a.album_id = p.album_id)
SELECT * FROM j
WHERE total_seconds IS DISTINCT FROM songs_seconds OR num_of_songs IS DISTINCT FROM songs_found

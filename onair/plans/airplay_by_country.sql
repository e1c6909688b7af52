WITH j AS (
    SELECT a.country, (CASE WHEN regexp_full_match(s.duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST(substr(s.duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(s.duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(s.duration, 7, 2) AS INTEGER) END) AS secs, (CASE WHEN regexp_full_match(d.start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d.start_time, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(d.start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(d.start_time, '%Y-%m-%d %H:%M') END) AS start_ts
    FROM dailysongs d JOIN songs s ON d.song_id = s.song_id
         JOIN artist_song c ON s.song_id = c.song_id JOIN artists a ON c.artist_id = a.artist_id
    WHERE d.num_of_listeners > 3500),
g AS (
    SELECT CASE WHEN GROUPING(strip_accents(lower(nfc_normalize(country)))) = 1 THEN 'TOTAL' ELSE min(country) END AS country,
           CAST(count(*) AS BIGINT) AS num_of_artists, max(secs) AS secs, GROUPING(strip_accents(lower(nfc_normalize(country)))) AS t
    FROM j GROUP BY ROLLUP (strip_accents(lower(nfc_normalize(country)))) HAVING count(*) >= 1)
SELECT country, num_of_artists, (CASE WHEN secs IS NOT NULL THEN lpad(CAST(secs // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((secs % 3600) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(secs % 60 AS VARCHAR), 2, '0') END) AS duration_of_longest_song
FROM g ORDER BY num_of_artists, t, country NULLS FIRST

WITH h AS (SELECT show_id, (CASE WHEN regexp_full_match(start_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(start_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(start_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(start_hour, 7, 2) AS INTEGER) END) AS s, (CASE WHEN regexp_full_match(end_hour, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) < 24 THEN TRY_CAST(substr(end_hour, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(end_hour, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(end_hour, 7, 2) AS INTEGER) END) AS e FROM shows),
slots AS (SELECT DISTINCT sp.presenter_id, sp.week_day, sp.show_id, h.s, h.e
          FROM show_presenter sp JOIN h ON sp.show_id = h.show_id
          WHERE h.s < h.e AND sp.presenter_id IS NOT NULL AND sp.week_day IS NOT NULL)
SELECT a.presenter_id, CAST(a.week_day AS INTEGER) AS week_day, a.show_id AS first_show_id, b.show_id AS second_show_id,
       CAST(least(a.e, b.e) - greatest(a.s, b.s) AS BIGINT) AS overlap_seconds
FROM slots a JOIN slots b ON a.presenter_id = b.presenter_id AND a.week_day = b.week_day AND a.show_id < b.show_id
WHERE a.s < b.e AND b.s < a.e

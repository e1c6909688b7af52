WITH slots AS (SELECT DISTINCT s.show_id, CAST(d.w AS INTEGER) AS week_day FROM shows s, range(1, 8) d(w)),
c AS (SELECT show_id, week_day, count(*) AS a, count(DISTINCT presenter_id) AS p FROM show_presenter
      WHERE week_day BETWEEN 1 AND 7 GROUP BY ALL)
SELECT slots.show_id, slots.week_day, CAST(coalesce(c.a, 0) AS BIGINT) AS assignments,
       CAST(coalesce(c.p, 0) AS BIGINT) AS presenters,
       CASE WHEN coalesce(c.p, 0) = 0 THEN 'gap' WHEN c.p = 1 THEN 'single' ELSE 'double' END AS status
FROM slots LEFT JOIN c ON slots.show_id = c.show_id AND slots.week_day = c.week_day

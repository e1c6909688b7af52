SELECT s.show_name, sp.week_day, e.first_name || ' ' || e.last_name AS presenter
FROM show_presenter sp JOIN shows s ON sp.show_id = s.show_id
     JOIN presenters p ON sp.presenter_id = p.presenter_id
     JOIN employees e ON p.presenter_id = e.employee_id
ORDER BY sp.week_day NULLS FIRST, sp.show_presenter_id

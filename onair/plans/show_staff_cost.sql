WITH history AS (WITH u AS (SELECT update_id, key_value AS employee_id, issued_at,
                  CASE WHEN regexp_full_match(new_value, '-?[0-9]+(\.[0-9]{1,2})?') AND abs(TRY_CAST(new_value AS DECIMAL(20,2))) < 100000000
                       THEN CAST(TRY_CAST(new_value AS DECIMAL(20,2)) AS DECIMAL(10,2)) END AS new_salary, new_value
           FROM row_updates WHERE table_name = 'employees' AND lower(column_name) = 'monthly_salary'),
e AS (SELECT employee_id,
             CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') AND abs(TRY_CAST(monthly_salary AS DECIMAL(20,2))) < 100000000
                  THEN CAST(TRY_CAST(monthly_salary AS DECIMAL(20,2)) AS DECIMAL(10,2)) END AS salary
      FROM employees)
SELECT update_id, employee_id,
       CASE WHEN row_number() OVER w = 1 THEN salary ELSE lag(new_salary) OVER w END AS old_salary, new_salary,
       issued_at AS valid_from, lead(issued_at) OVER w AS valid_until
FROM u JOIN e USING (employee_id) WHERE new_value IS NULL OR new_salary > 0
WINDOW w AS (PARTITION BY employee_id ORDER BY issued_at, update_id)),
starting AS (SELECT employee_id, CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') AND abs(TRY_CAST(monthly_salary AS DECIMAL(20,2))) < 100000000
                                      THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END AS salary FROM employees),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2023-07-31', INTERVAL 1 DAY)) AS DATE) AS day),
works AS (SELECT DISTINCT day, show_id, presenter_id AS employee_id FROM show_presenter JOIN days ON dayofweek(day) + 1 = week_day),
salaries AS (SELECT w.day, w.employee_id, s.salary AS start_salary,
                    (SELECT max_by({'new': new_salary}, {'a': valid_from, 'b': update_id}) FROM history h
                     WHERE h.employee_id = w.employee_id AND CAST(valid_from AS DATE) <= w.day) AS change,
                    count(*) AS shows
             FROM works w JOIN starting s USING (employee_id) GROUP BY w.day, w.employee_id, s.salary),
valid AS (SELECT *, CASE WHEN change IS NULL THEN start_salary ELSE change.new END AS salary FROM salaries),
priced AS (SELECT day, employee_id, CASE WHEN salary > 0 THEN CAST(salary AS DOUBLE) / day(last_day(day)) / shows END AS part FROM valid)
SELECT show_id, day AS cost_date, count(*) AS presenters, count(*) FILTER (part IS NULL) AS unpriced, coalesce(sum(part), 0) AS cost
FROM works JOIN priced USING (day, employee_id) GROUP BY ALL

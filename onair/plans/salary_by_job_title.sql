WITH e AS (SELECT rtrim(job_title, ' ') AS job_title, (CASE WHEN abs((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END)) < 100000000 THEN CAST((CASE WHEN regexp_full_match(monthly_salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(monthly_salary AS DECIMAL(20,2)) END) AS DECIMAL(10,2)) END) AS salary FROM employees),
g AS (SELECT job_title, GROUPING(job_title) = 1 AS is_total, CAST(count(*) AS BIGINT) AS headcount,
             CAST(count(salary) AS BIGINT) AS paid, min(salary) AS min_salary, max(salary) AS max_salary,
             CAST(sum(salary) AS DECIMAL(20,2)) AS total_salary
      FROM e GROUP BY ROLLUP (job_title))
SELECT job_title, is_total, headcount, paid, min_salary, max_salary, total_salary,
       CASE WHEN paid > 0 THEN CAST(round(total_salary / paid, 2) AS DECIMAL(14,2)) END AS avg_salary FROM g

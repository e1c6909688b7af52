SELECT employee_id, birth_date, hiredate FROM employees WHERE birth_date >= hiredate

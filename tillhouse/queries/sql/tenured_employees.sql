SELECT employee_id, name, salary, hire_date FROM employees WHERE year(hire_date) < 2021

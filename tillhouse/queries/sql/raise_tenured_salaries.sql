SELECT employee_id, name, hire_date, salary AS old_salary,
    round(salary * 1.05, 2)::DECIMAL(12,2) AS new_salary
FROM employees WHERE hire_date < '2021-01-01'

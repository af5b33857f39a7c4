SELECT a.employee_id AS emp1_id, a.name AS emp1_name, b.employee_id AS emp2_id, b.name AS emp2_name,
    manager_id
FROM employees a JOIN employees b USING (manager_id)
WHERE emp1_id != emp2_id
ORDER BY manager_id, emp1_id, emp2_id

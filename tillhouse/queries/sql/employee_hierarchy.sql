WITH RECURSIVE
-- include levels
SELECT employee_id, name, role, manager_id, level
FROM employees JOIN levels USING (employee_id)
ORDER BY level, employee_id

levels(employee_id, level) AS (
    SELECT employee_id, 0 FROM employees WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, level + 1 FROM employees e JOIN levels l ON e.manager_id = l.employee_id
)

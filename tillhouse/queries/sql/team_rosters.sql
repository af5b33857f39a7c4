SELECT manager_id, employee_id, name, count(*) OVER (PARTITION BY manager_id) - 1 AS peer_count
FROM employees WHERE manager_id IS NOT NULL
ORDER BY manager_id, employee_id

WITH RECURSIVE
-- include levels
,
gone AS (
    SELECT employee_id FROM employees
    SEMI JOIN (FROM work_requests WHERE kind = 'delete_employee') USING (employee_id)
),
remaining AS (
    SELECT employee_id, if(manager_id IN (FROM gone), NULL, manager_id) AS manager_id
    FROM employees ANTI JOIN gone USING (employee_id)
),
reshaped(employee_id, level_after, root_id) AS (
    SELECT employee_id, 0, employee_id FROM remaining WHERE manager_id IS NULL
    UNION ALL
    SELECT e.employee_id, level_after + 1, root_id
    FROM remaining e JOIN reshaped r ON e.manager_id = r.employee_id
)
SELECT employee_id, manager_id, level AS level_before, level_after, root_id
FROM remaining LEFT JOIN levels USING (employee_id) LEFT JOIN reshaped USING (employee_id)

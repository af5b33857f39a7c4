WITH RECURSIVE
-- include levels
,
below(employee_id, member_id, salary, steps) AS (
    SELECT employee_id, employee_id, NULL::DECIMAL(10,2), 0 FROM levels
    UNION ALL
    SELECT b.employee_id, e.employee_id, e.salary, steps + 1
    FROM below b JOIN employees e ON e.manager_id = b.member_id
)
SELECT employee_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) - 1 AS team_size,
    coalesce(sum(salary), 0) AS team_salary, max(steps) AS team_depth
FROM below GROUP BY employee_id

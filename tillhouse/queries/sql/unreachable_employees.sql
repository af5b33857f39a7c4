WITH RECURSIVE
-- include levels
,
above(employee_id, ancestor) AS (
    SELECT employee_id, manager_id FROM employees ANTI JOIN levels USING (employee_id)
    UNION
    SELECT a.employee_id, e.manager_id FROM above a JOIN employees e ON e.employee_id = a.ancestor
),
ends AS (
    SELECT employee_id, bool_or(ancestor = employee_id) AS in_ring,
        min(ancestor) FILTER (ancestor NOT IN (SELECT employee_id FROM employees)) AS lost_id,
        min(ancestor) FILTER (ancestor IN (SELECT ancestor FROM above WHERE ancestor = employee_id)) AS ring_id
    FROM above GROUP BY employee_id
)
SELECT employee_id,
    CASE WHEN lost_id IS NOT NULL THEN 'lost_manager' WHEN in_ring THEN 'in_ring' ELSE 'below_ring' END AS cause,
    coalesce(lost_id, ring_id) AS culprit_id
FROM ends

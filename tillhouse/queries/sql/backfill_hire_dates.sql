SELECT employee_id, coalesce(hire_date, offered) AS hire_date,
    employees.hire_date IS NULL AND offered IS NOT NULL AS backfilled
FROM employees LEFT JOIN (
    SELECT employee_id, arg_min(hire_date, request_id) AS offered FROM work_requests
    WHERE kind = 'set_hire_date' AND hire_date IS NOT NULL GROUP BY employee_id
) USING (employee_id)

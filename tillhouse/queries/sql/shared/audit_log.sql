audit_log AS (
    SELECT row_number() OVER (ORDER BY request_id) AS audit_id,
        employee_id, name, role, store_id, salary, manager_id, deleted_at
    FROM employees JOIN (
        SELECT employee_id, min(request_id) AS request_id,
            arg_min(requested_at, request_id) AS deleted_at
        FROM work_requests WHERE kind = 'delete_employee' GROUP BY employee_id
    ) USING (employee_id)
)

WITH dated AS (
    SELECT employee_id, salary, hire_date, coalesce(hire_date, offered) AS new_date
    FROM employees LEFT JOIN (
        SELECT employee_id, arg_min(hire_date, request_id) AS offered FROM work_requests
        WHERE kind = 'set_hire_date' AND hire_date IS NOT NULL GROUP BY employee_id
    ) USING (employee_id)
),
proposed(step, table_name, row_key, column_name, old_value, new_value, maximum) AS (
    SELECT 1, 'products', product_id, 'price', price::VARCHAR, round(price * 1.10, 2)::VARCHAR, 99999999.99
    FROM products WHERE category = 'Electronics'
    UNION ALL
    SELECT 2, 'employees', employee_id, 'hire_date', hire_date::VARCHAR, new_date::VARCHAR, NULL FROM dated
    UNION ALL
    SELECT 2, 'employees', employee_id, 'salary', salary::VARCHAR, round(salary * 1.05, 2)::VARCHAR, 99999999.99
    FROM dated WHERE new_date < '2021-01-01'
    UNION ALL
    SELECT 3, 'products', product_id, 'stock', stock::VARCHAR, (stock + sum(quantity))::VARCHAR, 2147483647
    FROM products JOIN shipments USING (product_id) GROUP BY product_id, stock
),
changes AS (FROM proposed WHERE old_value IS DISTINCT FROM new_value)
SELECT table_name, row_key, column_name, old_value, new_value FROM changes
WHERE step < ALL (
    SELECT step FROM changes WHERE TRY_CAST(new_value AS DECIMAL(38,2)) NOT BETWEEN 0 AND maximum
)

WITH decided AS (
    SELECT DISTINCT store_id,
        CASE
            WHEN store_id NOT IN (SELECT store_id FROM stores) THEN 'unknown'
            WHEN store_id IN (SELECT store_id FROM monthly_sales) THEN 'blocked'
            ELSE 'deleted'
        END AS outcome
    FROM work_requests WHERE kind = 'delete_store' AND store_id IS NOT NULL
)
SELECT *,
    (SELECT count(*) FROM employees e
     WHERE e.store_id = d.store_id AND outcome = 'deleted') AS employees_cleared,
    (SELECT count(*) FROM store_orders o
     WHERE o.store_id = d.store_id AND outcome = 'deleted') AS orders_cleared
FROM decided d

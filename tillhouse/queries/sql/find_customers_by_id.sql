SELECT DISTINCT request_id, r.customer_id, c.customer_id IS NOT NULL AS found,
    c.name, c.email, c.phone, c.city
FROM work_requests r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE kind = 'get_customer'

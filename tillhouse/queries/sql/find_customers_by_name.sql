SELECT request_id, count(c.customer_id) OVER (PARTITION BY request_id) AS match_count, c.*
FROM (SELECT DISTINCT request_id, name FROM work_requests WHERE kind = 'find_customer') r
LEFT JOIN customers c ON c.name = r.name
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.customer_id) = 1

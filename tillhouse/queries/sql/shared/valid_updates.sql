valid_updates AS (
    SELECT DISTINCT customer_id, name, email, phone, city, request_id, requested_at
    FROM work_requests
    WHERE kind = 'update_customer' AND customer_id IN (SELECT customer_id FROM customers)
        AND length(name) <= 255 AND length(email) <= 255
        AND length(phone) <= 20 AND length(city) <= 255
)

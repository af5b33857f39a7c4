WITH
-- include valid_updates
,
chosen AS (
    SELECT * FROM valid_updates u
    WHERE NOT EXISTS (FROM customers c WHERE c.email = u.email AND c.customer_id != u.customer_id)
        AND NOT EXISTS (FROM customers c WHERE c.phone = u.phone AND c.customer_id != u.customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1
),
applied AS (
    SELECT customer_id, name, email, phone, city FROM chosen
    QUALIFY request_id = min(request_id) OVER (PARTITION BY email)
        AND request_id = min(request_id) OVER (PARTITION BY phone)
)
SELECT *, true AS updated FROM applied
UNION ALL
SELECT *, false FROM customers ANTI JOIN applied USING (customer_id)

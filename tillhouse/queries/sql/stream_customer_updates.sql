WITH
-- include valid_updates
SELECT * FROM valid_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, request_id DESC) = 1

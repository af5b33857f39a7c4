WITH sheets AS (FROM sheet_rows WHERE target_table = 'payments'),
-- include sheet_records
,
offered AS (
    SELECT row_key AS payment_id, v['order_id']::BIGINT AS order_id,
        v['amount']::DECIMAL(10,2) AS amount, v['payment_method'] AS payment_method,
        v['payment_date']::DATE AS payment_date, row_id
    FROM sheet_records WHERE well_formed
)
SELECT * FROM offered ANTI JOIN payments USING (payment_id)
WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM store_orders)
QUALIFY row_id = min(row_id) OVER (PARTITION BY payment_id)

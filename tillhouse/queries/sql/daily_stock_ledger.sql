WITH days AS (
    SELECT product_id, ledger_date, sum(received)::BIGINT AS received, sum(sold)::BIGINT AS sold
    FROM (
        SELECT product_id, shipment_date AS ledger_date, quantity AS received, 0 AS sold
        FROM shipments WHERE shipment_date IS NOT NULL
        UNION ALL
        SELECT product_id, order_date, 0, quantity
        FROM order_items JOIN store_orders USING (order_id) WHERE quantity IS NOT NULL
    )
    GROUP BY ALL
)
SELECT days.*,
    (stock + sum(received - sold) OVER (PARTITION BY product_id ORDER BY ledger_date))::BIGINT AS balance
FROM days JOIN products USING (product_id)

WITH net AS (
    SELECT product_id, sum(quantity)::BIGINT AS net_quantity
    FROM (SELECT DISTINCT * FROM work_requests WHERE kind = 'add_stock' AND quantity IS NOT NULL)
    GROUP BY product_id
)
SELECT product_id, stock AS stock_before, net_quantity,
    CASE
        WHEN stock IS NULL THEN 'untracked'
        WHEN stock + net_quantity BETWEEN 0 AND 2147483647 THEN 'applied'
        ELSE 'refused'
    END AS outcome,
    if(outcome = 'applied', stock + net_quantity, stock)::INTEGER AS stock_after
FROM products JOIN net USING (product_id)

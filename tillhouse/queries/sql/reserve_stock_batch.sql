WITH judged AS (
    SELECT *, coalesce(quantity >= 1, false) AND coalesce(price >= 0, true)
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
        AND (order_id IS NULL OR order_id IN (SELECT order_id FROM store_orders)) AS is_valid
    FROM order_items
),
running AS (
    SELECT *, sum(quantity) FILTER (is_valid) OVER (PARTITION BY product_id ORDER BY order_item_id) AS needed
    FROM judged
),
per_product AS (
    SELECT product_id, stock AS opening_stock,
        coalesce(sum(quantity) FILTER (is_valid), 0)::BIGINT AS demand,
        count(*) FILTER (NOT is_valid) AS invalid_lines,
        min(order_item_id) FILTER (is_valid AND needed > stock) AS first_short_item_id
    FROM products LEFT JOIN running USING (product_id)
    GROUP BY product_id, stock
),
decided AS (
    SELECT *, NOT EXISTS (FROM judged WHERE NOT is_valid)
        AND NOT EXISTS (FROM per_product WHERE first_short_item_id IS NOT NULL) AS batch_accepted
    FROM per_product
)
SELECT *, if(batch_accepted, opening_stock - demand, opening_stock)::INTEGER AS closing_stock
FROM decided

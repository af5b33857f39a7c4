SELECT product_id, name, stock AS stock_before, coalesce(sum(quantity), 0)::BIGINT AS shipped,
    stock + shipped AS stock_after
FROM products LEFT JOIN shipments USING (product_id)
GROUP BY product_id, name, stock

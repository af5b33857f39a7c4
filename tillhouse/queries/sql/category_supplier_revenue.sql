SELECT CASE grouping(category, supplier_id)
        WHEN 0 THEN 'supplier' WHEN 1 THEN 'category' ELSE 'total'
    END AS grain,
    category, supplier_id, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(i.price::DECIMAL(20,2) * quantity), 0) AS revenue
FROM order_items i JOIN products USING (product_id)
GROUP BY ROLLUP (category, supplier_id)

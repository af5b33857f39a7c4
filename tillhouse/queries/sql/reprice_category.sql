SELECT product_id, name, price AS old_price, round(price * 1.10, 2)::DECIMAL(12,2) AS new_price
FROM products WHERE category = 'Electronics'

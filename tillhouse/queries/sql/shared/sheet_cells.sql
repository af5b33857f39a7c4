rules(target_table, column_name, kind, required, max_length, minimum, is_key, defaulted) AS (VALUES
    ('stores', 'store_id', 'id', true, NULL, NULL, true, false),
    ('stores', 'name', 'text', true, 255, NULL, false, false),
    ('stores', 'location', 'text', true, 255, NULL, false, false),
    ('stores', 'manager_id', 'id', false, NULL, NULL, false, false),
    ('employees', 'employee_id', 'id', true, NULL, NULL, true, false),
    ('employees', 'name', 'text', true, 255, NULL, false, false),
    ('employees', 'role', 'text', true, 100, NULL, false, false),
    ('employees', 'store_id', 'id', false, NULL, NULL, false, false),
    ('employees', 'salary', 'money', false, NULL, 0, false, false),
    ('employees', 'manager_id', 'id', false, NULL, NULL, false, false),
    ('employees', 'hire_date', 'date', false, NULL, NULL, false, false),
    ('customers', 'customer_id', 'id', true, NULL, NULL, true, false),
    ('customers', 'name', 'text', true, 255, NULL, false, false),
    ('customers', 'email', 'text', true, 255, NULL, false, false),
    ('customers', 'phone', 'text', true, 20, NULL, false, false),
    ('customers', 'city', 'text', true, 255, NULL, false, false),
    ('suppliers', 'supplier_id', 'id', true, NULL, NULL, true, false),
    ('suppliers', 'name', 'text', true, 255, NULL, false, false),
    ('suppliers', 'contact_person', 'text', true, 255, NULL, false, false),
    ('suppliers', 'phone', 'text', true, 20, NULL, false, false),
    ('suppliers', 'city', 'text', true, 255, NULL, false, false),
    ('products', 'product_id', 'id', true, NULL, NULL, true, false),
    ('products', 'name', 'text', true, 255, NULL, false, false),
    ('products', 'category', 'text', true, 100, NULL, false, false),
    ('products', 'price', 'money', false, NULL, 0, false, false),
    ('products', 'stock', 'int', false, NULL, 0, false, false),
    ('products', 'supplier_id', 'id', false, NULL, NULL, false, false),
    ('store_orders', 'order_id', 'id', true, NULL, NULL, true, false),
    ('store_orders', 'customer_id', 'id', false, NULL, NULL, false, false),
    ('store_orders', 'store_id', 'id', false, NULL, NULL, false, false),
    ('store_orders', 'order_date', 'date', true, NULL, NULL, false, true),
    ('store_orders', 'total_amount', 'money', false, NULL, 0, false, false),
    ('store_orders', 'order_status', 'text', false, NULL, NULL, false, false),
    ('order_items', 'order_item_id', 'id', true, NULL, NULL, true, false),
    ('order_items', 'order_id', 'id', false, NULL, NULL, false, false),
    ('order_items', 'product_id', 'id', false, NULL, NULL, false, false),
    ('order_items', 'quantity', 'int', false, NULL, 1, false, false),
    ('order_items', 'price', 'money', false, NULL, 0, false, false),
    ('payments', 'payment_id', 'id', true, NULL, NULL, true, false),
    ('payments', 'order_id', 'id', false, NULL, NULL, false, false),
    ('payments', 'amount', 'money', false, NULL, 0, false, false),
    ('payments', 'payment_method', 'text', true, 50, NULL, false, false),
    ('payments', 'payment_date', 'date', true, NULL, NULL, false, true),
    ('shipments', 'shipment_id', 'id', true, NULL, NULL, true, false),
    ('shipments', 'product_id', 'id', false, NULL, NULL, false, false),
    ('shipments', 'quantity', 'int', true, NULL, NULL, false, false),
    ('shipments', 'shipment_date', 'date', false, NULL, NULL, false, true)
),
located AS (
    SELECT *, list_position(
        [translate(trim(entry, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         FOR entry IN header],
        column_name
    ) AS place
    FROM sheets JOIN rules USING (target_table)
),
texts AS (
    SELECT * EXCLUDE (cells, place), place IS NOT NULL AS named,
        nullif(cells[place], '') AS cell, trim(cells[place], ' ') AS bare
    FROM located
),
sheet_cells AS (
    SELECT *, CASE
        WHEN kind = 'text' THEN if(length(cell) > max_length, NULL, cell)
        WHEN kind = 'id' AND regexp_full_match(bare, '-?[0-9]+(\.0)?')
            THEN TRY_CAST(split_part(bare, '.', 1) AS BIGINT)::VARCHAR
        WHEN kind = 'int' AND regexp_full_match(bare, '-?[0-9]+(\.0)?')
            THEN TRY_CAST(split_part(bare, '.', 1) AS INTEGER)::VARCHAR
        WHEN kind = 'money' AND regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(bare AS DECIMAL(10,2))::VARCHAR
        WHEN kind = 'date' AND regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN if(bare >= '0001', TRY_CAST(bare AS DATE)::VARCHAR, NULL)
        WHEN kind = 'date' AND regexp_full_match(bare, '[0-9]{5}')
            THEN (DATE '1899-12-30' + TRY_CAST(bare AS INTEGER))::VARCHAR
    END AS value_text
    FROM texts
)

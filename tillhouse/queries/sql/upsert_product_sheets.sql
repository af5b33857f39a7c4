WITH sheets AS (FROM sheet_rows WHERE target_table = 'products'),
-- include sheet_records
,
latest AS (
    SELECT row_key AS product_id, v, named_columns FROM sheet_records
    WHERE well_formed AND (
        v['supplier_id'] IS NULL OR v['supplier_id']::BIGINT IN (SELECT supplier_id FROM suppliers)
    )
    QUALIFY row_id = max(row_id) OVER (PARTITION BY row_key)
),
merged AS (
    SELECT product_id, coalesce(v['name'], name) AS name, coalesce(v['category'], category) AS category,
        if(list_contains(named_columns, 'price'), v['price']::DECIMAL(10,2), price) AS price,
        if(list_contains(named_columns, 'stock'), v['stock']::INTEGER, stock) AS stock,
        if(list_contains(named_columns, 'supplier_id'), v['supplier_id']::BIGINT, supplier_id) AS supplier_id
    FROM products FULL JOIN latest USING (product_id)
)
SELECT m.*,
    CASE
        WHEN p.product_id IS NULL THEN 'inserted'
        WHEN m IS DISTINCT FROM p THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM merged m LEFT JOIN products p ON p.product_id = m.product_id

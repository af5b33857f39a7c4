WITH reach AS (
    SELECT supplier_id, supplier_id IN (SELECT supplier_id FROM suppliers) AS is_stored,
        (SELECT count(*) FROM products p WHERE p.supplier_id = r.supplier_id) AS supplied,
        (SELECT count(*) FROM products p JOIN shipments USING (product_id)
         WHERE p.supplier_id = r.supplier_id) AS shipped,
        (SELECT count(*) FROM products p JOIN order_items USING (product_id)
         WHERE p.supplier_id = r.supplier_id) AS sold
    FROM (SELECT DISTINCT supplier_id FROM work_requests WHERE kind = 'delete_supplier') r
    WHERE supplier_id IS NOT NULL
)
SELECT supplier_id,
    CASE WHEN NOT is_stored THEN 'unknown' WHEN shipped > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
    if(outcome = 'blocked', shipped, 0) AS blocking_shipments,
    if(outcome = 'deleted', supplied, 0) AS products_deleted,
    if(outcome = 'deleted', sold, 0) AS items_deleted
FROM reach

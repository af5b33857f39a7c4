WITH sheets AS (FROM sheet_rows WHERE target_table = 'shipments'),
-- include sheet_records
,
offered AS (
    SELECT row_id, row_key AS shipment_id, v['product_id']::BIGINT AS product_id,
        v['quantity']::INTEGER AS quantity, v['shipment_date']::DATE AS shipment_date
    FROM sheet_records WHERE well_formed
)
SELECT * EXCLUDE (row_id) FROM offered
WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM products)
QUALIFY row_id = min(row_id) OVER (PARTITION BY shipment_id)

WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, record_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
    FROM change_log
), current AS (
    SELECT * FROM newest WHERE rn = 1 AND is_active = 1
)
SELECT record_id AS outbound_order_id, shipment_id, warehouse_id, owner_id,
       CASE status WHEN -1 THEN 'short of stock' WHEN 0 THEN 'cancelled' WHEN 1 THEN 'ordered' WHEN 2 THEN 'to pick'
                   WHEN 3 THEN 'to check' WHEN 4 THEN 'shipped' WHEN 5 THEN 'arrived' WHEN 6 THEN 'awaiting replenishment'
                   WHEN 7 THEN 'cancelled when shipped' ELSE 'other' END AS status_label,
       CASE WHEN out_mode = 1 THEN 'delivery' WHEN coalesce(out_mode, 0) = 0 THEN 'self-collection' ELSE 'other' END AS mode_label,
       coalesce(department, 'other') AS department, created, printed, updated_at
FROM current
WHERE source_table = 'outbound_orders'

-- Device identifier scans with direction and the cleaned identifier.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id),
pv AS (SELECT DISTINCT * FROM product_versions),
pi AS (
  SELECT product_id, is_device,
         CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE created_at END AS vstart,
         coalesce(lead(created_at) OVER w, CASE WHEN is_active = 0 THEN updated_at END) AS vend
  FROM pv WINDOW w AS (PARTITION BY product_id ORDER BY created_at, updated_at, row_hash))
SELECT d.movement_id, d.warehouse_id, d.owner_id, d.product_id, d.created,
       CASE WHEN d.is_out = 1 THEN 'out' ELSE 'in' END AS direction,
       regexp_replace(d.trace_ref, '[\r\n\t]', '', 'g') AS device_code
FROM d JOIN pi ON pi.product_id = d.product_id AND pi.vstart <= d.created AND (pi.vend IS NULL OR d.created < pi.vend)
WHERE d.trace_ref IS NOT NULL AND pi.is_device = 1

-- Stock movements with the storage category valid at the movement time.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id),
pv AS (SELECT DISTINCT * FROM product_versions),
pi AS (
  SELECT product_id, storage_code, class_code, is_active, updated_at,
         CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE created_at END AS vstart,
         coalesce(lead(created_at) OVER w, CASE WHEN is_active = 0 THEN updated_at END) AS vend
  FROM pv WINDOW w AS (PARTITION BY product_id ORDER BY created_at, updated_at, row_hash)),
sm AS (
  SELECT d.*, CASE WHEN is_out = 1 THEN 'out' ELSE 'in' END AS direction,
         CASE WHEN pi.storage_code = 2 THEN 'cold chain' WHEN pi.class_code IN (501, 502, 503, 504, 505) THEN 'herbal' ELSE 'other' END AS storage_category
  FROM d JOIN pi ON pi.product_id = d.product_id AND pi.vstart <= d.created AND (pi.vend IS NULL OR d.created < pi.vend))

SELECT movement_id, warehouse_id, owner_id, product_id, direction, storage_category, created FROM sm

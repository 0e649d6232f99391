-- Current keyed order table: the newest row of each order, when it is active.
SELECT order_id, row_hash, status, confirmed, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
  FROM order_versions) WHERE rn = 1 AND is_active = 1

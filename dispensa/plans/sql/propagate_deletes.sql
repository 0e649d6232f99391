-- Latest active header per order, less orders deleted at least as recently.
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                          FROM order_versions WHERE is_active = 1) WHERE rn = 1),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                     FROM order_versions) WHERE rn = 1)
SELECT order_id, row_hash, updated_at FROM t
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.order_id = t.order_id AND n.is_active = 0 AND n.updated_at >= t.updated_at)

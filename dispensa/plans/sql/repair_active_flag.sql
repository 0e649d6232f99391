-- Active flag recomputed: newest version of the order, never retired.
WITH d AS (SELECT DISTINCT * FROM order_versions)
SELECT order_id, row_hash, created_at, updated_at,
       CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) = 1
             AND created_at = updated_at THEN 1 ELSE 0 END AS is_active
FROM d

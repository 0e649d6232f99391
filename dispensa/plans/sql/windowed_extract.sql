-- Sales line rows whose order was created or confirmed in the 60 days before 2025-12-01.
SELECT l.line_id, l.order_id, l.row_hash, l.created_at FROM order_line_versions l
WHERE EXISTS (SELECT 1 FROM order_versions o WHERE o.order_id = l.order_id AND (
  (o.created >= TIMESTAMP '2025-12-01' - INTERVAL 60 DAY AND o.created < TIMESTAMP '2025-12-01') OR
  (o.confirmed >= TIMESTAMP '2025-12-01' - INTERVAL 60 DAY AND o.confirmed < TIMESTAMP '2025-12-01')))

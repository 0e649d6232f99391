-- References of current rows by relation, each looked up in its parent table by itself.
WITH present AS (
  SELECT 'order_versions' AS tab, order_id AS id, is_active, created_at, updated_at, row_hash FROM order_versions
  UNION ALL SELECT 'order_line_versions', line_id, is_active, created_at, updated_at, row_hash FROM order_line_versions
  UNION ALL SELECT 'product_versions', product_id, is_active, created_at, updated_at, row_hash FROM product_versions
  UNION ALL SELECT 'customer_versions', customer_id, is_active, created_at, updated_at, row_hash FROM customer_versions
  UNION ALL SELECT 'settlement_lines', settlement_line_id, is_active, created_at, updated_at, row_hash FROM settlement_lines
  UNION ALL SELECT source_table, record_id, is_active, created_at, updated_at, row_hash FROM change_log),
parents AS (
  SELECT tab, id, arg_max(is_active, (created_at, updated_at, row_hash)) AS alive FROM present GROUP BY ALL),
refs AS (
  SELECT 'order_line_versions.order_id' AS relation, 'order_versions' AS parent, line_id AS id, order_id AS ref, is_active, created_at, updated_at, row_hash FROM order_line_versions
  UNION ALL SELECT 'order_line_versions.product_id', 'product_versions', line_id, product_id, is_active, created_at, updated_at, row_hash FROM order_line_versions
  UNION ALL SELECT 'order_versions.customer_id', 'customer_versions', order_id, customer_id, is_active, created_at, updated_at, row_hash FROM order_versions
  UNION ALL SELECT 'settlement_lines.sales_line_id', 'order_line_versions', settlement_line_id, sales_line_id, is_active, created_at, updated_at, row_hash FROM settlement_lines
  UNION ALL SELECT 'receipt_lines.settlement_line_id', 'settlement_lines', receipt_line_id, settlement_line_id, is_active, created_at, updated_at, row_hash FROM receipt_lines
  UNION ALL SELECT 'approval_requests.order_id', 'order_versions', record_id, order_id, is_active, created_at, updated_at, row_hash FROM change_log WHERE source_table = 'approval_requests'
  UNION ALL SELECT 'approval_actions.request_id', 'approval_requests', record_id, request_id, is_active, created_at, updated_at, row_hash FROM change_log WHERE source_table = 'approval_actions'
  UNION ALL SELECT 'approval_actions.task_id', 'approval_tasks', record_id, task_id, is_active, created_at, updated_at, row_hash FROM change_log WHERE source_table = 'approval_actions'
  UNION ALL SELECT 'transport_notes.dispatch_id', 'dispatches', record_id, dispatch_id, is_active, created_at, updated_at, row_hash FROM change_log WHERE source_table = 'transport_notes'
  UNION ALL SELECT 'till_receipts.store_id', 'stores', record_id, store_id, is_active, created_at, updated_at, row_hash FROM change_log WHERE source_table = 'till_receipts'
  UNION ALL SELECT 'till_receipts.member_id', 'members', record_id, member_id, is_active, created_at, updated_at, row_hash FROM change_log WHERE source_table = 'till_receipts'
  UNION ALL SELECT 'members.card_type_id', 'card_types', record_id, card_type_id, is_active, created_at, updated_at, row_hash FROM change_log WHERE source_table = 'members'),
newest AS (
  SELECT * FROM refs QUALIFY row_number() OVER (PARTITION BY relation, id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) = 1)
SELECT relation, count(*) FILTER (n.is_active = 1) AS checked,
       count(*) FILTER (n.is_active = 1 AND alive = 1) AS matched,
       count(*) FILTER (n.is_active = 1 AND ref IS NULL) AS empty,
       count(*) FILTER (n.is_active = 1 AND ref IS NOT NULL AND p.id IS NULL) AS unknown,
       count(*) FILTER (n.is_active = 1 AND alive = 0) AS deleted
FROM newest n LEFT JOIN parents p ON p.tab = n.parent AND p.id = n.ref
GROUP BY relation

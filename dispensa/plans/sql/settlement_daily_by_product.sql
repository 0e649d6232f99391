-- Daily settled quantity, amounts, cost and margin per product and procurement type.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_versions) WHERE rn = 1 AND is_active = 1),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_line_versions) WHERE rn = 1 AND is_active = 1),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlement_line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM settlement_lines) WHERE rn = 1 AND is_active = 1),
r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM receipt_lines) WHERE rn = 1 AND is_active = 1),
sale AS (
  SELECT l.line_id, l.order_id, o.unit_id, o.customer_id, o.status, o.created,
         CASE WHEN p.is_device = 1 THEN CAST(o.confirmed AS DATE) ELSE CAST(o.created AS DATE) END AS business_date,
         CAST(round(l.quantity * l.unit_price, 4) AS DECIMAL(18,4)) AS amount,
         CASE WHEN l.tender_won = 1 OR EXISTS (
                SELECT 1 FROM quota_terms q WHERE q.is_active = 1 AND q.unit_id = o.unit_id AND q.product_id = l.product_id
                  AND q.starts <= o.created AND o.created <= q.ends) THEN 'procured' ELSE 'none' END AS procurement_type
  FROM l JOIN o ON l.order_id = o.order_id
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                            FROM product_versions) WHERE rn = 1 AND is_active = 1) p ON p.product_id = l.product_id),
g AS (
  SELECT CAST(s.settle_confirmed AS DATE) AS stat_date, s.product_id, sale.procurement_type, count(*) AS settle_lines,
         sum(s.quantity) AS quantity, sum(s.amount) AS settle_amount, sum(s.net_amount) AS net_amount, sum(s.cost) AS cost,
         sum(s.net_amount - s.cost) AS profit_cost
  FROM s JOIN sale ON sale.line_id = s.sales_line_id
  WHERE s.settle_status = 1 AND s.settle_confirmed IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN net_amount = 0 THEN 0 ELSE round(profit_cost / net_amount, 4) END AS margin_cost FROM g

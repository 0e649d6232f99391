-- Order-level and line-level receivable amounts, times and statuses for confirmed ordinary sales.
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
sold AS (
  SELECT l.line_id, l.order_id, o.confirmed AS order_confirmed, CAST(round(l.quantity * l.unit_price, 4) AS DECIMAL(18,4)) AS sold
  FROM l JOIN o ON l.order_id = o.order_id WHERE o.status = 1),
rs AS (
  SELECT settlement_line_id, sum(amount) AS rsum,
         max(CASE WHEN method = 1 THEN applied ELSE receipt_confirmed END) AS rlast
  FROM r WHERE receipt_status = 1 GROUP BY settlement_line_id),
sl AS (
  SELECT s.*, rs.rsum,
         (s.collect_flag = 1 OR s.amount = 0 OR coalesce(abs(rs.rsum) >= abs(s.amount), false)) AS line_paid,
         coalesce(rs.rlast, s.settle_confirmed) AS line_paid_time
  FROM s LEFT JOIN rs ON rs.settlement_line_id = s.settlement_line_id
  WHERE s.settle_status = 1 AND s.sales_line_id IS NOT NULL),
agg AS (
  SELECT sales_line_id, bool_or(collect_flag = 1) AS exempt, sum(amount) AS ssum, max(settle_confirmed) AS slast,
         bool_and(line_paid) AS all_paid, max(line_paid_time) AS plast, sum(rsum) AS rtotal
  FROM sl GROUP BY sales_line_id),
f AS (
  SELECT sold.*, agg.*,
         (coalesce(agg.exempt, false) OR sold.sold = 0 OR coalesce(abs(agg.ssum) >= abs(sold.sold), false)) AS settled
  FROM sold LEFT JOIN agg ON agg.sales_line_id = sold.line_id),
rl AS (
  SELECT line_id, order_id, sold,
         CASE WHEN settled THEN 1 ELSE 0 END AS is_settled,
         CASE WHEN settled THEN coalesce(slast, order_confirmed) END AS settled_at,
         CAST(CASE WHEN settled THEN coalesce(ssum, 0) ELSE 0 END AS DECIMAL(28,4)) AS settled_amount,
         CASE WHEN settled AND coalesce(all_paid, true) THEN 1 ELSE 0 END AS is_paid,
         CASE WHEN settled AND coalesce(all_paid, true) THEN coalesce(plast, coalesce(slast, order_confirmed)) END AS paid_at,
         CAST(CASE WHEN settled AND coalesce(all_paid, true) THEN coalesce(rtotal, 0) ELSE 0 END AS DECIMAL(28,4)) AS paid_amount
  FROM f),
d AS (
  SELECT rl.*, o.unit_id, o.customer_id,
         CASE WHEN p.is_device = 1 THEN CAST(o.confirmed AS DATE) ELSE CAST(o.created AS DATE) END AS business_date
  FROM rl JOIN l ON l.line_id = rl.line_id JOIN o ON o.order_id = l.order_id
  LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                            FROM product_versions) WHERE rn = 1 AND is_active = 1) p ON p.product_id = l.product_id
  WHERE o.status = 1 AND o.sale_mode = 1),
od AS (SELECT order_id, CAST(sum(sold) AS DECIMAL(28,4)) AS order_amount, min(is_settled) AS order_settled, max(settled_at) AS s_at,
              min(is_paid) AS order_paid, max(paid_at) AS p_at FROM d GROUP BY order_id)
SELECT d.order_id, d.line_id, d.unit_id, d.customer_id, d.business_date, od.order_amount, od.order_settled,
       CASE WHEN od.order_settled = 1 THEN od.s_at END AS order_settled_at, od.order_paid,
       CASE WHEN od.order_paid = 1 THEN od.p_at END AS order_paid_at,
       CASE WHEN od.order_paid = 1 THEN 'paid' WHEN od.order_settled = 1 THEN 'settled' ELSE 'open' END AS order_status,
       d.sold AS line_amount, d.settled_amount, d.paid_amount, d.settled_at, d.paid_at,
       CASE WHEN d.is_paid = 1 THEN 'paid' WHEN d.is_settled = 1 THEN 'settled' ELSE 'open' END AS line_status
FROM d JOIN od ON od.order_id = d.order_id

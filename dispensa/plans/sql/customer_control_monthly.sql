-- Monthly control report per unit and customer: this month, last month and the mean of the four before, by correlated subqueries.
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
  SELECT date_trunc('month', rl.settled_at) AS m, unit_id, customer_id, procurement_type, 's' AS step,
         CAST(rl.settled_at AS DATE) - business_date AS days
  FROM rl JOIN sale USING (line_id) WHERE rl.settled_at IS NOT NULL AND business_date IS NOT NULL
  UNION ALL
  SELECT date_trunc('month', rl.paid_at), unit_id, customer_id, procurement_type, 'p', CAST(rl.paid_at AS DATE) - business_date
  FROM rl JOIN sale USING (line_id) WHERE rl.paid_at IS NOT NULL AND business_date IS NOT NULL),
cycle AS (
  SELECT CAST(m AS DATE) AS stat_month, unit_id, customer_id,
         count(*) FILTER (step = 's') AS settled_lines,
         coalesce(avg(days) FILTER (step = 's'), 0) AS days_settled,
         coalesce(avg(days) FILTER (step = 's' AND procurement_type = 'procured'), 0) AS days_settled_procured,
         coalesce(avg(days) FILTER (step = 's' AND procurement_type = 'none'), 0) AS days_settled_other,
         count(*) FILTER (step = 'p') AS paid_lines,
         coalesce(avg(days) FILTER (step = 'p'), 0) AS days_paid,
         coalesce(avg(days) FILTER (step = 'p' AND procurement_type = 'procured'), 0) AS days_paid_procured,
         coalesce(avg(days) FILTER (step = 'p' AND procurement_type = 'none'), 0) AS days_paid_other
  FROM d GROUP BY ALL),
s_m AS (SELECT date_trunc('month', o.created)::DATE AS stat_month, o.unit_id, o.customer_id, sum(round(l.quantity * l.unit_price, 4)) AS sales_amount,
               sum(CASE WHEN l.batch_price IS NULL THEN 0 ELSE round((l.unit_price - l.batch_price) * l.quantity, 2) END) AS profit
        FROM l JOIN o ON l.order_id = o.order_id WHERE o.status = 1 AND o.created IS NOT NULL GROUP BY ALL),
st_m AS (SELECT date_trunc('month', s.settle_confirmed)::DATE AS stat_month, unit_id, customer_id, sum(s.amount) AS settled_amount
         FROM s JOIN sale ON sale.line_id = s.sales_line_id WHERE s.settle_status = 1 GROUP BY ALL),
r_m AS (SELECT date_trunc('month', CASE WHEN r.method = 1 THEN r.applied ELSE r.receipt_confirmed END)::DATE AS stat_month, unit_id, customer_id,
               sum(r.amount) AS received_amount
        FROM r JOIN s ON s.settlement_line_id = r.settlement_line_id JOIN sale ON sale.line_id = s.sales_line_id
        WHERE r.receipt_status = 1 GROUP BY ALL),
t AS (SELECT stat_month, unit_id, customer_id, CAST(sales_amount AS DECIMAL(28,4)) AS sales_amount, CAST(profit AS DECIMAL(28,4)) AS profit,
             CAST(coalesce(settled_amount, 0) AS DECIMAL(28,4)) AS settled_amount, CAST(coalesce(received_amount, 0) AS DECIMAL(28,4)) AS received_amount,
             coalesce(days_settled, 0) AS days_settled, coalesce(days_settled_procured, 0) AS days_settled_procured, coalesce(days_settled_other, 0) AS days_settled_other, coalesce(days_paid, 0) AS days_paid, coalesce(days_paid_procured, 0) AS days_paid_procured, coalesce(days_paid_other, 0) AS days_paid_other
      FROM s_m LEFT JOIN st_m USING (stat_month, unit_id, customer_id) LEFT JOIN r_m USING (stat_month, unit_id, customer_id)
      LEFT JOIN cycle USING (stat_month, unit_id, customer_id))
SELECT stat_month, unit_id, customer_id,
       sales_amount, CAST(coalesce((SELECT p.sales_amount FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS DECIMAL(28,4)) AS prev_sales_amount,
       CAST(coalesce((SELECT avg(p.sales_amount) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS DECIMAL(30,6)) AS mean4_sales_amount,
       profit, CAST(coalesce((SELECT p.profit FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS DECIMAL(28,4)) AS prev_profit,
       CAST(coalesce((SELECT avg(p.profit) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS DECIMAL(30,6)) AS mean4_profit,
       settled_amount, CAST(coalesce((SELECT p.settled_amount FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS DECIMAL(28,4)) AS prev_settled_amount,
       CAST(coalesce((SELECT avg(p.settled_amount) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS DECIMAL(30,6)) AS mean4_settled_amount,
       received_amount, CAST(coalesce((SELECT p.received_amount FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS DECIMAL(28,4)) AS prev_received_amount,
       CAST(coalesce((SELECT avg(p.received_amount) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS DECIMAL(30,6)) AS mean4_received_amount,
       coalesce((SELECT p.days_settled FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS prev_days_settled,
       coalesce((SELECT avg(p.days_settled) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS mean4_days_settled,
       coalesce((SELECT p.days_settled_procured FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS prev_days_settled_procured,
       coalesce((SELECT avg(p.days_settled_procured) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS mean4_days_settled_procured,
       coalesce((SELECT p.days_settled_other FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS prev_days_settled_other,
       coalesce((SELECT avg(p.days_settled_other) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS mean4_days_settled_other,
       coalesce((SELECT p.days_paid FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS prev_days_paid,
       coalesce((SELECT avg(p.days_paid) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS mean4_days_paid,
       coalesce((SELECT p.days_paid_procured FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS prev_days_paid_procured,
       coalesce((SELECT avg(p.days_paid_procured) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS mean4_days_paid_procured,
       coalesce((SELECT p.days_paid_other FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id AND p.stat_month = t.stat_month - INTERVAL 1 MONTH), 0) AS prev_days_paid_other,
       coalesce((SELECT avg(p.days_paid_other) FROM t p WHERE p.unit_id = t.unit_id AND p.customer_id = t.customer_id
                   AND p.stat_month >= t.stat_month - INTERVAL 4 MONTH AND p.stat_month < t.stat_month), 0) AS mean4_days_paid_other
FROM t

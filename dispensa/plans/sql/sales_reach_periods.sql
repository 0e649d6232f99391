-- Distinct buyers, products and orders per unit and calendar period, and over all units, counted from the lines.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_versions) WHERE rn = 1 AND is_active = 1 AND status = 1 AND sale_type = 1 AND created IS NOT NULL),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_line_versions) WHERE rn = 1 AND is_active = 1),
s AS (
  SELECT p.period_type, CAST(date_trunc(p.period_type, o.created) AS DATE) AS period_start, o.unit_id, o.customer_id, l.product_id, o.order_id
  FROM l JOIN o USING (order_id), (VALUES ('month'), ('quarter'), ('year')) p(period_type))
SELECT period_type, period_start, unit_id, count(DISTINCT customer_id) AS buyers, count(DISTINCT product_id) AS products,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM s GROUP BY GROUPING SETS ((period_type, period_start, unit_id), (period_type, period_start))

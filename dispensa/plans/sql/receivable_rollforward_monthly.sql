-- Opening and closing balance of receivables with age bands per unit, customer and month, from all events up to each month's end.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_versions) WHERE rn = 1 AND is_active = 1 AND sale_mode = 1),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_line_versions) WHERE rn = 1 AND is_active = 1),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY settlement_line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM settlement_lines) WHERE rn = 1 AND is_active = 1),
r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM receipt_lines) WHERE rn = 1 AND is_active = 1 AND receipt_status = 1),
e AS (
  SELECT unit_id, customer_id, CAST(created AS DATE) AS day, round(quantity * unit_price, 4) AS sold, 0 AS received FROM l JOIN o USING (order_id)
  UNION ALL
  SELECT o.unit_id, o.customer_id, CAST(CASE WHEN r.method = 1 THEN r.applied ELSE r.receipt_confirmed END AS DATE), 0, r.amount
  FROM r JOIN s USING (settlement_line_id) JOIN l ON l.line_id = s.sales_line_id JOIN o ON o.order_id = l.order_id),
d AS (
  SELECT unit_id, customer_id, day, sum(sold) AS sold, sum(received) AS received
  FROM e WHERE day < DATE '2026-01-01' GROUP BY ALL),
m AS (
  SELECT unit_id, customer_id, CAST(unnest(generate_series(date_trunc('month', min(day)), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS stat_month
  FROM d GROUP BY unit_id, customer_id),
a AS (
  SELECT m.*, d.sold, d.received, d.day >= m.stat_month AS now, CAST(last_day(m.stat_month) AS DATE) - d.day AS age, d.sold - d.received AS net
  FROM m JOIN d ON d.unit_id = m.unit_id AND d.customer_id = m.customer_id AND d.day <= last_day(m.stat_month))
SELECT stat_month, unit_id, customer_id,
       CAST(coalesce(sum(net) FILTER (NOT now), 0) AS DECIMAL(28,4)) AS opening, CAST(coalesce(sum(sold) FILTER (now), 0) AS DECIMAL(28,4)) AS sold,
       CAST(coalesce(sum(received) FILTER (now), 0) AS DECIMAL(28,4)) AS received, CAST(sum(net) AS DECIMAL(28,4)) AS closing,
       CAST(coalesce(sum(net) FILTER (age <= 365), 0) AS DECIMAL(28,4)) AS band_1,
       CAST(coalesce(sum(net) FILTER (age BETWEEN 366 AND 730), 0) AS DECIMAL(28,4)) AS band_2,
       CAST(coalesce(sum(net) FILTER (age BETWEEN 731 AND 1095), 0) AS DECIMAL(28,4)) AS band_3,
       CAST(coalesce(sum(net) FILTER (age BETWEEN 1096 AND 1460), 0) AS DECIMAL(28,4)) AS band_4,
       CAST(coalesce(sum(net) FILTER (age BETWEEN 1461 AND 1825), 0) AS DECIMAL(28,4)) AS band_5,
       CAST(coalesce(sum(net) FILTER (age > 1825), 0) AS DECIMAL(28,4)) AS band_6
FROM a GROUP BY stat_month, unit_id, customer_id

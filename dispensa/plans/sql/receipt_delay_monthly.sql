-- Median and p95 days from order to receipt per month of receipt, with all-owner and grand subtotals.
WITH x AS (
  SELECT date_trunc('month', CAST(received AS DATE))::DATE AS stat_month, warehouse_id, owner_id, operation, CAST(CAST(received AS DATE) - CAST(ordered AS DATE) AS DOUBLE) AS days
  FROM inbound_lines WHERE received IS NOT NULL AND date_trunc('month', CAST(received AS DATE))::DATE < DATE '2026-01-01'),
lv AS (SELECT stat_month, warehouse_id, owner_id, operation, days FROM x
       UNION ALL SELECT stat_month, warehouse_id, -1, operation, days FROM x
       UNION ALL SELECT stat_month, warehouse_id, -1, 'all', days FROM x)
SELECT stat_month, warehouse_id, CAST(owner_id AS BIGINT) AS owner_id, operation, count(*) AS lines,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.95) AS p95_days
FROM lv GROUP BY ALL

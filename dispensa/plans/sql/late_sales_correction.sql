-- Days before the last close whose sales differ between the close and a month later, from two whole rebuilds.
WITH closes(side, cut) AS (VALUES ('before', TIMESTAMP '2025-12-01'), ('after', TIMESTAMP '2026-01-01')),
orders AS (
  SELECT side, o.* FROM closes JOIN order_versions o ON o.created_at < cut
  QUALIFY row_number() OVER (PARTITION BY side, order_id ORDER BY o.created_at DESC, o.updated_at DESC, row_hash DESC) = 1
          AND NOT (is_active = 0 AND updated_at < cut)),
lines AS (
  SELECT side, l.* FROM closes JOIN order_line_versions l ON l.created_at < cut
  QUALIFY row_number() OVER (PARTITION BY side, line_id ORDER BY l.created_at DESC, l.updated_at DESC, row_hash DESC) = 1
          AND NOT (is_active = 0 AND updated_at < cut)),
days AS (
  SELECT CAST(o.created AS DATE) AS stat_date, o.unit_id,
         coalesce(sum(round(l.quantity * l.unit_price, 4)) FILTER (side = 'before'), 0) AS amount_before,
         coalesce(sum(round(l.quantity * l.unit_price, 4)) FILTER (side = 'after'), 0) AS amount_after,
         count(*) FILTER (side = 'before') AS lines_before, count(*) FILTER (side = 'after') AS lines_after
  FROM lines l JOIN orders o USING (side, order_id)
  WHERE o.status = 1 AND o.created IS NOT NULL
  GROUP BY ALL)
SELECT stat_date, unit_id, CAST(amount_before AS DECIMAL(28,4)) AS amount_before, CAST(amount_after AS DECIMAL(28,4)) AS amount_after,
       lines_before, lines_after
FROM days
WHERE stat_date < DATE '2025-12-01' AND (amount_before <> amount_after OR lines_before <> lines_after)

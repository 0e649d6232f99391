-- Sales line history after the nightly capture of 2025-07-01 into the history as of 2025-06-01.
WITH d AS (SELECT DISTINCT * FROM order_line_versions),
h0 AS (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
       FROM d WHERE created_at < TIMESTAMP '2025-06-01'),
h AS (SELECT line_id, order_id, row_hash, created_at, updated_at,
             CASE WHEN rn = 1 AND (is_active = 1 OR updated_at >= TIMESTAMP '2025-06-01') THEN 1 ELSE 0 END AS is_active FROM h0),
win AS (SELECT DISTINCT order_id FROM order_versions WHERE
          (created >= TIMESTAMP '2025-07-01' - INTERVAL 60 DAY AND created < TIMESTAMP '2025-07-01') OR
          (confirmed >= TIMESTAMP '2025-07-01' - INTERVAL 60 DAY AND confirmed < TIMESTAMP '2025-07-01')),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                     FROM d WHERE created_at < TIMESTAMP '2025-07-01') WHERE rn = 1
      AND NOT (is_active = 0 AND updated_at < TIMESTAMP '2025-07-01')),
e AS (SELECT line_id, row_hash FROM s WHERE order_id IN (SELECT order_id FROM win)),
retire AS (SELECT h.line_id, h.row_hash, h.created_at FROM h WHERE h.is_active = 1 AND h.order_id IN (SELECT order_id FROM win)
           AND NOT EXISTS (SELECT 1 FROM e WHERE e.line_id = h.line_id AND e.row_hash = h.row_hash))
SELECT h.line_id, h.row_hash, h.created_at,
       CASE WHEN r.line_id IS NOT NULL THEN TIMESTAMP '2025-07-01' WHEN h.is_active = 1 THEN h.created_at ELSE h.updated_at END AS updated_at,
       CASE WHEN r.line_id IS NOT NULL THEN 0 ELSE h.is_active END AS is_active
FROM h LEFT JOIN retire r ON r.line_id = h.line_id AND r.row_hash = h.row_hash AND r.created_at = h.created_at
UNION ALL
SELECT e.line_id, e.row_hash, TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-01', 1 FROM e
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.is_active = 1 AND h.line_id = e.line_id AND h.row_hash = e.row_hash)

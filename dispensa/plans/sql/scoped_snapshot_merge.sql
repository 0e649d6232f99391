-- Change capture of a customer snapshot taken 2025-07-01 into the history as of 2025-01-01.
WITH d AS (SELECT DISTINCT * FROM customer_versions),
h0 AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
       FROM d WHERE created_at < TIMESTAMP '2025-01-01'),
h AS (SELECT customer_id, row_hash, created_at,
             CASE WHEN rn = 1 AND (is_active = 1 OR updated_at >= TIMESTAMP '2025-01-01') THEN 1 ELSE 0 END AS is_active,
             updated_at FROM h0),
s0 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                      FROM d WHERE created_at < TIMESTAMP '2025-07-01') WHERE rn = 1
       AND NOT (is_active = 0 AND updated_at < TIMESTAMP '2025-07-01')),
s AS (SELECT customer_id, row_hash FROM s0 WHERE created_at >= TIMESTAMP '2025-07-01' - INTERVAL 60 DAY AND created_at < TIMESTAMP '2025-07-01')
SELECT h.customer_id, h.row_hash, h.created_at,
       CASE WHEN h.is_active = 1 AND ((h.created_at >= TIMESTAMP '2025-07-01' - INTERVAL 60 DAY AND h.created_at < TIMESTAMP '2025-07-01') OR h.customer_id IN (SELECT customer_id FROM s)) AND NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id = h.customer_id AND s.row_hash = h.row_hash)
            THEN TIMESTAMP '2025-07-01' WHEN h.is_active = 1 THEN h.created_at ELSE h.updated_at END AS updated_at,
       CASE WHEN h.is_active = 1 AND ((h.created_at >= TIMESTAMP '2025-07-01' - INTERVAL 60 DAY AND h.created_at < TIMESTAMP '2025-07-01') OR h.customer_id IN (SELECT customer_id FROM s)) AND NOT EXISTS (SELECT 1 FROM s WHERE s.customer_id = h.customer_id AND s.row_hash = h.row_hash)
            THEN 0 ELSE h.is_active END AS is_active
FROM h
UNION ALL
SELECT s.customer_id, s.row_hash, TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-01', 1 FROM s
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.is_active = 1 AND h.customer_id = s.customer_id AND h.row_hash = s.row_hash)

-- Keyed order table: latest header before 2025-06-01, replaced by the latest change in June 2025.
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                          FROM order_versions WHERE created_at < TIMESTAMP '2025-06-01') WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                     FROM order_versions WHERE created_at >= TIMESTAMP '2025-06-01' AND created_at < TIMESTAMP '2025-07-01') WHERE rn = 1)
SELECT order_id, row_hash, status, created_at, is_active FROM c
UNION ALL
SELECT order_id, row_hash, status, created_at, is_active FROM t WHERE order_id NOT IN (SELECT order_id FROM c)

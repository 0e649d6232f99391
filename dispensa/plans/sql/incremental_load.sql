-- Keyed line table before 2025-06-01 upserted with active versions changed since its high-water mark minus 60 days.
WITH a AS (SELECT * FROM order_line_versions WHERE is_active = 1),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                     FROM a WHERE updated_at < TIMESTAMP '2025-06-01') WHERE rn = 1),
m AS (SELECT max(updated_at) AS hw FROM t),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                     FROM a WHERE (SELECT hw FROM m) IS NULL OR updated_at >= (SELECT hw FROM m) - INTERVAL 60 DAY) WHERE rn = 1)
SELECT line_id, row_hash, quantity, updated_at FROM c
UNION ALL
SELECT line_id, row_hash, quantity, updated_at FROM t WHERE line_id NOT IN (SELECT line_id FROM c)

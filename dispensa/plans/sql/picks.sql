-- Manual picks with cases rounded up from units.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id)

SELECT movement_id, warehouse_id, owner_id,
       CASE WHEN task_type = 1 AND source_type = 2 THEN 'order' WHEN task_type = 1 AND source_type = 3 THEN 'wave' ELSE 'replenishment' END AS pick_kind,
       loose, CAST(CASE WHEN pack_size IS NULL OR pack_size = 0 THEN 0 ELSE ceil(loose / pack_size) END AS BIGINT) AS pick_cases,
       CASE WHEN finished IS NOT NULL THEN CAST(trunc(epoch(finished - created) / 60) AS BIGINT) END AS pick_minutes
FROM d WHERE carton_type IS NULL AND ((task_type = 1 AND source_type IN (2, 3)) OR (task_type = 2 AND source_type = 4))

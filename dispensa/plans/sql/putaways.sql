-- Inbound and replenishment put-aways.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id)

SELECT movement_id, warehouse_id, owner_id, CASE WHEN source_type = 1 THEN 'inbound' ELSE 'replenishment' END AS kind, cases, loose,
       CASE WHEN finished IS NOT NULL THEN CAST(trunc(epoch(finished - created) / 60) AS BIGINT) END AS minutes
FROM d WHERE task_type = 3 AND source_type IN (1, 4)

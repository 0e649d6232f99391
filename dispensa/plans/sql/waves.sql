-- Picking wave headers.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id)
SELECT wave_id, arg_min(warehouse_id, (created, movement_id)) AS warehouse_id, arg_min(owner_id, (created, movement_id)) AS owner_id,
       min(created) AS created, max(finished) AS finished, count(*) AS movements, count(DISTINCT box_no) AS boxes
FROM d WHERE wave_id IS NOT NULL GROUP BY wave_id

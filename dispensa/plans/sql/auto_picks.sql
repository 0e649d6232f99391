-- Automated carton picks.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id)

SELECT movement_id, warehouse_id, owner_id, upper(trim(carton_type)) AS carton,
       CASE WHEN upper(trim(carton_type)) = 'A' THEN 1 ELSE 0 END AS loose_lines,
       CAST(CASE WHEN upper(trim(carton_type)) = 'A' THEN loose ELSE 0 END AS DECIMAL(16,6)) AS loose_units,
       CAST(CASE WHEN upper(trim(carton_type)) = 'A' THEN 0 WHEN pack_size IS NULL OR pack_size = 0 THEN NULL ELSE round(loose / pack_size, 6) END AS DECIMAL(24,6)) AS cases
FROM d WHERE carton_type IS NOT NULL

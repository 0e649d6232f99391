-- Daily workload per warehouse and direction over distinct movements.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id)
SELECT CAST(created AS DATE) AS stat_date, warehouse_id, is_out, count(*) AS moves,
       CAST(sum(cases) AS DECIMAL(26,6)) AS cases, CAST(sum(loose) AS DECIMAL(26,6)) AS loose
FROM d GROUP BY ALL

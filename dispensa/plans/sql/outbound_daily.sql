-- Outbound work per day, warehouse and section.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id),
x AS (SELECT *, CASE WHEN finished IS NOT NULL THEN CAST(trunc(epoch(finished - created) / 60) AS BIGINT) END AS mins FROM d WHERE is_out = 1)
SELECT CAST(created AS DATE) AS stat_date, warehouse_id, section_id,
       count(*) FILTER (WHERE carton_type IS NULL) AS manual_picks, count(*) FILTER (WHERE carton_type IS NOT NULL) AS auto_picks,
       count(*) FILTER (WHERE trace_ref IS NOT NULL) AS trace_scans, count(DISTINCT box_no) AS boxes,
       CAST(coalesce(sum(cases), 0) AS DECIMAL(26,6)) AS cases,
       CAST(sign(sum(mins)) * ((abs(sum(mins)) * 200 + count(mins)) // (2 * count(mins))) AS DOUBLE) / 100 AS mean_pick_minutes
FROM x GROUP BY ALL

-- What waited for shelving when a line was received, by comparing it with every line of its warehouse.
WITH lines AS (
  SELECT DISTINCT inbound_line_id, warehouse_id, owner_id, received, cases, coalesce(shelved, auto_shelved) AS shelf
  FROM inbound_lines WHERE received IS NOT NULL)
SELECT a.inbound_line_id, a.warehouse_id, a.owner_id, a.received, count(b.inbound_line_id) AS waiting_lines,
       CAST(coalesce(sum(b.cases), 0) AS DECIMAL(26,6)) AS waiting_cases, count(b.inbound_line_id) FILTER (b.owner_id = a.owner_id) AS waiting_own,
       CASE WHEN a.shelf > a.received THEN CAST(floor(epoch_us(a.shelf) / 60000000) - floor(epoch_us(a.received) / 60000000)
            - CASE WHEN epoch_us(a.shelf) % 60000000 < epoch_us(a.received) % 60000000 THEN 1 ELSE 0 END AS BIGINT) END AS wait_minutes
FROM lines a LEFT JOIN lines b
  ON b.warehouse_id = a.warehouse_id AND b.inbound_line_id <> a.inbound_line_id AND b.received <= a.received AND a.received < b.shelf
GROUP BY ALL

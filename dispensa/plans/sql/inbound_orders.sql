-- Inbound order headers with line count, automatic flag and progress status.
WITH d AS (SELECT DISTINCT ON (inbound_line_id) * FROM inbound_lines ORDER BY inbound_line_id)
SELECT inbound_id, arg_min(warehouse_id, (ordered, inbound_line_id)) AS warehouse_id, arg_min(owner_id, (ordered, inbound_line_id)) AS owner_id,
       arg_min(operation, (ordered, inbound_line_id)) AS operation, min(ordered) AS ordered, count(*) AS lines,
       max(coalesce(is_automatic, 0)) AS is_automatic,
       CASE WHEN bool_and(coalesce(shelved, auto_shelved) IS NOT NULL) THEN 'shelved' WHEN bool_and(received IS NOT NULL) THEN 'received' ELSE 'open' END AS status
FROM d GROUP BY inbound_id

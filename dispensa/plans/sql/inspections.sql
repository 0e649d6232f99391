-- Per inspection: lines, first inspection time, cases and loose units.
WITH d AS (SELECT DISTINCT ON (inbound_line_id) * FROM inbound_lines ORDER BY inbound_line_id)
SELECT inspection_id, arg_min(warehouse_id, inbound_line_id) AS warehouse_id, count(*) AS lines, min(inspected) AS inspected,
       CAST(sum(cases) AS DECIMAL(26,6)) AS cases, CAST(sum(loose) AS DECIMAL(26,6)) AS loose
FROM d WHERE inspection_id IS NOT NULL GROUP BY inspection_id

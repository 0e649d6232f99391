-- Inbound workload per day of receipt, warehouse, owner and category, with an all-category row.
WITH d AS (SELECT DISTINCT ON (inbound_line_id) * FROM inbound_lines ORDER BY inbound_line_id),
x AS (SELECT CAST(received AS DATE) AS stat_date, coalesce(regexp_replace(lower(trim(category)), ' +', ' ', 'g'), 'other') AS category, * EXCLUDE (category) FROM d WHERE received IS NOT NULL),
m AS (
  SELECT stat_date, warehouse_id, owner_id, category, count(*) AS received_lines, CAST(sum(cases) AS DECIMAL(26,6)) AS received_cases,
         CAST(sum(loose) AS DECIMAL(26,6)) AS received_loose, count(inspected) AS inspected_lines, count(shelved) AS manual_shelved_lines,
         count(auto_shelved) AS auto_shelved_lines, count(DISTINCT product_id) AS products
  FROM x GROUP BY ALL
  UNION ALL
  SELECT stat_date, warehouse_id, owner_id, 'all', count(*), CAST(sum(cases) AS DECIMAL(26,6)), CAST(sum(loose) AS DECIMAL(26,6)), count(inspected),
         count(shelved), count(auto_shelved), count(DISTINCT product_id)
  FROM x GROUP BY ALL)
SELECT * FROM m

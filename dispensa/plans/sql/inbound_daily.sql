-- Daily inbound activity per warehouse, owner, category and operation, each activity on its own date.
WITH d AS (SELECT DISTINCT ON (inbound_line_id) * FROM inbound_lines ORDER BY inbound_line_id),
t AS (
  SELECT d.*, coalesce(shelved, auto_shelved) AS shelf,
         CASE WHEN ordered IS NOT NULL AND received IS NOT NULL THEN CAST(trunc(epoch(received - ordered) / 60) AS BIGINT) END AS order_receipt_min,
         CASE WHEN ordered IS NOT NULL AND received IS NOT NULL THEN CASE WHEN ordered IS NULL OR received IS NULL OR received <= ordered THEN 0
     WHEN CAST(ordered AS DATE) = CAST(received AS DATE) THEN greatest(CAST(trunc(epoch(least(received, CAST(received AS DATE) + INTERVAL '21:59:59') - greatest(ordered, CAST(ordered AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
     ELSE greatest(CAST(trunc(epoch(CAST(ordered AS DATE) + INTERVAL '21:59:59' - greatest(ordered, CAST(ordered AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
        + greatest(CAST(trunc(epoch(least(received, CAST(received AS DATE) + INTERVAL '21:59:59') - (CAST(received AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
        + 840 * (CAST(received AS DATE) - CAST(ordered AS DATE) - 1) END END AS order_receipt_work,
         CASE WHEN received IS NOT NULL AND inspected IS NOT NULL THEN CAST(trunc(epoch(inspected - received) / 60) AS BIGINT) END AS receipt_inspect_min,
         CASE WHEN received IS NOT NULL AND inspected IS NOT NULL THEN CASE WHEN received IS NULL OR inspected IS NULL OR inspected <= received THEN 0
     WHEN CAST(received AS DATE) = CAST(inspected AS DATE) THEN greatest(CAST(trunc(epoch(least(inspected, CAST(inspected AS DATE) + INTERVAL '21:59:59') - greatest(received, CAST(received AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
     ELSE greatest(CAST(trunc(epoch(CAST(received AS DATE) + INTERVAL '21:59:59' - greatest(received, CAST(received AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
        + greatest(CAST(trunc(epoch(least(inspected, CAST(inspected AS DATE) + INTERVAL '21:59:59') - (CAST(inspected AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
        + 840 * (CAST(inspected AS DATE) - CAST(received AS DATE) - 1) END END AS receipt_inspect_work,
         CASE WHEN inspected IS NOT NULL AND coalesce(shelved, auto_shelved) IS NOT NULL THEN CAST(trunc(epoch(coalesce(shelved, auto_shelved) - inspected) / 60) AS BIGINT) END AS inspect_shelf_min,
         CASE WHEN inspected IS NOT NULL AND coalesce(shelved, auto_shelved) IS NOT NULL THEN CASE WHEN inspected IS NULL OR coalesce(shelved, auto_shelved) IS NULL OR coalesce(shelved, auto_shelved) <= inspected THEN 0
     WHEN CAST(inspected AS DATE) = CAST(coalesce(shelved, auto_shelved) AS DATE) THEN greatest(CAST(trunc(epoch(least(coalesce(shelved, auto_shelved), CAST(coalesce(shelved, auto_shelved) AS DATE) + INTERVAL '21:59:59') - greatest(inspected, CAST(inspected AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
     ELSE greatest(CAST(trunc(epoch(CAST(inspected AS DATE) + INTERVAL '21:59:59' - greatest(inspected, CAST(inspected AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
        + greatest(CAST(trunc(epoch(least(coalesce(shelved, auto_shelved), CAST(coalesce(shelved, auto_shelved) AS DATE) + INTERVAL '21:59:59') - (CAST(coalesce(shelved, auto_shelved) AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0)
        + 840 * (CAST(coalesce(shelved, auto_shelved) AS DATE) - CAST(inspected AS DATE) - 1) END END AS inspect_shelf_work,
         CASE WHEN received IS NOT NULL AND coalesce(shelved, auto_shelved) IS NOT NULL THEN CAST(trunc(epoch(coalesce(shelved, auto_shelved) - received) / 60) AS BIGINT) END AS receipt_shelf_min
  FROM d),
lt AS (SELECT t.*, CASE WHEN inspect_shelf_work IS NOT NULL THEN coalesce(receipt_inspect_work, 0) + inspect_shelf_work END AS receipt_shelf_work FROM t)
,
x AS (SELECT lt.*, coalesce(regexp_replace(lower(trim(category)), ' +', ' ', 'g'), 'other') AS category_norm, CAST(received AS DATE) - CAST(ordered AS DATE) AS days FROM lt WHERE is_recheck <> 1 AND is_automatic <> 1),
acts AS (
  SELECT 'ordered' AS act, CAST(ordered AS DATE) AS stat_date, * FROM x UNION ALL
  SELECT 'received', CAST(received AS DATE), * FROM x UNION ALL
  SELECT 'inspected', CAST(inspected AS DATE), * FROM x UNION ALL
  SELECT 'shelved', CAST(shelved AS DATE), * FROM x UNION ALL
  SELECT 'auto_shelved', CAST(auto_shelved AS DATE), * FROM x UNION ALL
  SELECT 'shelf', CAST(shelf AS DATE), * FROM x)
SELECT stat_date, warehouse_id, owner_id, category_norm, operation,
       count(*) FILTER (WHERE act = 'ordered') AS ordered_lines, count(*) FILTER (WHERE act = 'received') AS received_lines,
       count(*) FILTER (WHERE act = 'inspected') AS inspected_lines, count(*) FILTER (WHERE act = 'shelved') AS shelved_lines,
       count(*) FILTER (WHERE act = 'auto_shelved') AS auto_shelved_lines,
       CAST(sign(sum(order_receipt_min) FILTER (WHERE act = 'received')) * ((abs(sum(order_receipt_min) FILTER (WHERE act = 'received')) * 200 + count(order_receipt_min) FILTER (WHERE act = 'received') * 60) // (120 * count(order_receipt_min) FILTER (WHERE act = 'received'))) AS DOUBLE) / 100 AS mean_receipt_hours,
       count(*) FILTER (WHERE act = 'received' AND days <= 2) AS received_2d, count(*) FILTER (WHERE act = 'received' AND days <= 7) AS received_7d,
       count(*) FILTER (WHERE act = 'shelf' AND receipt_shelf_min <= 1440) AS shelved_24h,
       count(*) FILTER (WHERE act = 'shelf' AND receipt_shelf_min <= 2880) AS shelved_48h
FROM acts WHERE stat_date IS NOT NULL GROUP BY ALL

-- Inbound service levels per day of stage completion, warehouse and category, with an all-category row.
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
x AS (SELECT lt.*, coalesce(regexp_replace(lower(trim(category)), ' +', ' ', 'g'), 'other') AS category_norm FROM lt WHERE is_automatic <> 1),
st AS (
  SELECT warehouse_id, category_norm, 'order_receipt' AS stage, CAST(received AS DATE) AS end_day, order_receipt_min AS m, order_receipt_work AS w FROM x WHERE ordered IS NOT NULL AND received IS NOT NULL UNION ALL
  SELECT warehouse_id, category_norm, 'receipt_inspect', CAST(inspected AS DATE), receipt_inspect_min, receipt_inspect_work FROM x WHERE received IS NOT NULL AND inspected IS NOT NULL UNION ALL
  SELECT warehouse_id, category_norm, 'inspect_shelf', CAST(shelf AS DATE), inspect_shelf_min, inspect_shelf_work FROM x WHERE inspected IS NOT NULL AND shelf IS NOT NULL UNION ALL
  SELECT warehouse_id, category_norm, 'receipt_shelf', CAST(shelf AS DATE), receipt_shelf_min, receipt_shelf_work FROM x WHERE received IS NOT NULL AND shelf IS NOT NULL),
both_levels AS (SELECT end_day AS stat_date, warehouse_id, category_norm AS category, stage, m, w FROM st
                UNION ALL SELECT end_day, warehouse_id, 'all', stage, m, w FROM st)
SELECT stat_date, warehouse_id, category, stage, count(*) AS lines,
       CAST(sign(sum(m)) * ((abs(sum(m)) * 20000 + count(m) * 60) // (120 * count(m))) AS DOUBLE) / 10000 AS mean_hours, quantile_cont(m / 60.0, 0.5) AS median_hours, quantile_cont(m / 60.0, 0.95) AS p95_hours,
       CAST(sign(sum(w)) * ((abs(sum(w)) * 20000 + count(w) * 60) // (120 * count(w))) AS DOUBLE) / 10000 AS mean_work_hours, quantile_cont(w / 60.0, 0.5) AS median_work_hours, quantile_cont(w / 60.0, 0.95) AS p95_work_hours,
       CAST(sign(sum(CASE WHEN m <= 1440 THEN 1 ELSE 0 END)) * ((abs(sum(CASE WHEN m <= 1440 THEN 1 ELSE 0 END)) * 20000 + count(CASE WHEN m <= 1440 THEN 1 ELSE 0 END) * 1) // (2 * count(CASE WHEN m <= 1440 THEN 1 ELSE 0 END))) AS DOUBLE) / 10000 AS within_24h,
       CASE WHEN stage = 'receipt_shelf' THEN CAST(sign(sum(CASE WHEN m <= 2880 THEN 1 ELSE 0 END)) * ((abs(sum(CASE WHEN m <= 2880 THEN 1 ELSE 0 END)) * 20000 + count(CASE WHEN m <= 2880 THEN 1 ELSE 0 END) * 1) // (2 * count(CASE WHEN m <= 2880 THEN 1 ELSE 0 END))) AS DOUBLE) / 10000 END AS within_48h
FROM both_levels GROUP BY 1, 2, 3, 4

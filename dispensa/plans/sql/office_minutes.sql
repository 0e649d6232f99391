-- Office minutes Monday to Friday 08:00-20:00 from creation to confirmation, summed over a generated calendar.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_versions) WHERE rn = 1 AND is_active = 1 AND created IS NOT NULL AND confirmed IS NOT NULL),
cal AS (
  SELECT order_id, created AS s, confirmed AS e, unnest(generate_series(CAST(created AS DATE), CAST(confirmed AS DATE), INTERVAL 1 DAY)) AS day
  FROM o WHERE confirmed > created),
per_day AS (
  SELECT order_id,
         CASE WHEN dayofweek(day) IN (0, 6) THEN 0 ELSE
           greatest(CAST(floor(epoch(least(e, CAST(day AS DATE) + INTERVAL 20 HOUR) - greatest(s, CAST(day AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0) END AS m
  FROM cal)
SELECT o.order_id, CAST(coalesce(sum(per_day.m), 0) AS BIGINT) AS office_minutes
FROM o LEFT JOIN per_day ON per_day.order_id = o.order_id GROUP BY o.order_id

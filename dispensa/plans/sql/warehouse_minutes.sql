-- Working minutes from receipt to shelving: first and last day clipped to 08:00:00-21:59:59,
-- 840 for each full day between, summed day by day over a generated calendar.
WITH d AS (SELECT DISTINCT ON (inbound_line_id) * FROM inbound_lines ORDER BY inbound_line_id),
x AS (SELECT inbound_line_id, received AS s, coalesce(shelved, auto_shelved) AS e FROM d),
cal AS (
  SELECT inbound_line_id, s, e, unnest(generate_series(CAST(s AS DATE), CAST(e AS DATE), INTERVAL 1 DAY)) AS day
  FROM x WHERE s IS NOT NULL AND e IS NOT NULL AND e > s),
per_day AS (
  SELECT inbound_line_id,
         CASE WHEN CAST(day AS DATE) > CAST(s AS DATE) AND CAST(day AS DATE) < CAST(e AS DATE) THEN 840 ELSE
         greatest(CAST(floor(epoch(least(e, CAST(day AS DATE) + INTERVAL '21:59:59') - greatest(s, CAST(day AS DATE) + INTERVAL 8 HOUR)) / 60) AS BIGINT), 0) END AS m
  FROM cal),
w AS (SELECT inbound_line_id, sum(m) AS working FROM per_day GROUP BY inbound_line_id)
SELECT x.inbound_line_id, CAST(coalesce(w.working, 0) AS BIGINT) AS working_minutes,
       CAST(trunc(epoch(x.e - x.s) / 60) AS BIGINT) AS elapsed_minutes
FROM x LEFT JOIN w ON w.inbound_line_id = x.inbound_line_id

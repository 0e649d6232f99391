-- Junk creation times before 2012 replaced by the confirmation time.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_versions) WHERE rn = 1 AND is_active = 1)

SELECT order_id,
       CASE WHEN created < TIMESTAMP '2012-01-01 00:00:00' AND confirmed IS NOT NULL THEN confirmed ELSE created END AS created_fixed,
       CASE WHEN created < TIMESTAMP '2012-01-01 00:00:00' AND confirmed IS NOT NULL THEN 1 ELSE 0 END AS repaired
FROM o

-- Each current order with the customer version valid at its creation time.
WITH o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM order_versions) WHERE rn = 1 AND is_active = 1),
cv AS (SELECT DISTINCT customer_id, created_at, updated_at, row_hash, customer_name, type_code FROM customer_versions),
ci AS (
  SELECT customer_id, customer_name, type_code,
         CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE created_at END AS vstart,
         lead(created_at) OVER w AS vend
  FROM cv WINDOW w AS (PARTITION BY customer_id ORDER BY created_at, updated_at, row_hash))
SELECT o.order_id, o.customer_id, ci.customer_name, ci.type_code
FROM o LEFT JOIN ci ON ci.customer_id = o.customer_id AND ci.vstart <= o.created AND (ci.vend IS NULL OR o.created < ci.vend)

-- Inbound lines with days to receipt and the storage category valid when ordered.
WITH d AS (SELECT DISTINCT ON (inbound_line_id) * FROM inbound_lines ORDER BY inbound_line_id),
pv AS (SELECT DISTINCT * FROM product_versions),
pi AS (
  SELECT product_id, storage_code, class_code,
         CASE WHEN row_number() OVER w = 1 THEN TIMESTAMP '1970-01-01 00:00:00' ELSE created_at END AS vstart,
         coalesce(lead(created_at) OVER w, CASE WHEN is_active = 0 THEN updated_at END) AS vend
  FROM pv WINDOW w AS (PARTITION BY product_id ORDER BY created_at, updated_at, row_hash))
SELECT d.inbound_line_id, d.inbound_id, d.warehouse_id, d.owner_id, d.product_id, d.operation, d.ordered,
       CAST(d.ordered AS DATE) AS order_date, d.received, CAST(d.received AS DATE) AS receive_date,
       CAST(CAST(d.received AS DATE) - CAST(d.ordered AS DATE) AS INTEGER) AS days_to_receipt,
       coalesce(CASE WHEN pi.storage_code = 2 THEN 'cold chain' WHEN pi.class_code IN (501, 502, 503, 504, 505) THEN 'herbal'
                     WHEN pi.product_id IS NOT NULL THEN 'other' END, 'other') AS storage_category,
       coalesce(d.is_recheck, 0) AS is_recheck, coalesce(d.is_automatic, 0) AS is_automatic
FROM d LEFT JOIN pi ON pi.product_id = d.product_id AND pi.vstart <= d.ordered AND (pi.vend IS NULL OR d.ordered < pi.vend)

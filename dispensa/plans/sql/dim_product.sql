-- Current products with codes, storage category, status labels and device flag.
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM product_versions) WHERE rn = 1 AND is_active = 1)
SELECT product_id, product_name, scope_code, class_code, finance_code, storage_code,
       CASE WHEN storage_code = 2 THEN 'cold chain' WHEN class_code IN (501, 502, 503, 504, 505) THEN 'herbal' ELSE 'other' END AS storage_category,
       concat_ws(',', CASE WHEN can_buy = 1 THEN 'buyable' END, CASE WHEN can_sell = 1 THEN 'sellable' END,
                 CASE WHEN can_return = 1 THEN 'returnable' END, CASE WHEN is_stopped = 1 THEN 'stopped' END) AS status_labels,
       is_device, pack_size
FROM p

-- Status flags of each current product as one label string.
WITH p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                 FROM product_versions) WHERE rn = 1 AND is_active = 1)

SELECT product_id,
       concat_ws(',', CASE WHEN can_buy = 1 THEN 'buyable' END, CASE WHEN can_sell = 1 THEN 'sellable' END,
                 CASE WHEN can_return = 1 THEN 'returnable' END, CASE WHEN is_stopped = 1 THEN 'stopped' END) AS labels,
       CAST((can_buy = 1)::INT + (can_sell = 1)::INT + (can_return = 1)::INT + (is_stopped = 1)::INT AS INTEGER) AS label_count
FROM p

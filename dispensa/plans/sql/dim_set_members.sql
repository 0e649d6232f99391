-- Distinct members of the active campaigns' customer, exclusion and product sets.
SELECT DISTINCT * FROM (
  SELECT campaign_id, 'customer' AS set_kind, unnest(customer_ids) AS member_id FROM campaigns WHERE is_active = 1
  UNION ALL SELECT campaign_id, 'excluded', unnest(excluded_ids) FROM campaigns WHERE is_active = 1
  UNION ALL SELECT campaign_id, 'product', unnest(product_ids) FROM campaigns WHERE is_active = 1)
WHERE member_id IS NOT NULL

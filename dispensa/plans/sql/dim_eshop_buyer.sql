-- Distinct customer and web-shop buyer pairs.
SELECT DISTINCT customer_id, buyer_id FROM web_listings
WHERE kind = 'customer' AND customer_id IS NOT NULL AND buyer_id IS NOT NULL

-- The product history as stored.
SELECT product_id, product_name, pack_size, created_at, is_active FROM product_versions

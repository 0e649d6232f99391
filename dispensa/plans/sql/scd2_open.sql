-- Open-style type-2 product dimension.
WITH pv AS (SELECT DISTINCT * FROM product_versions),
n AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at, updated_at, row_hash) AS version FROM pv),
s AS (SELECT *, CASE WHEN version = 1 THEN DATE '1970-01-01' ELSE CAST(created_at AS DATE) END AS valid_from FROM n)
SELECT product_id, CAST(version AS INTEGER) AS version, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY product_id ORDER BY version), DATE '9999-12-31') AS valid_to,
       CASE WHEN lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) IS NULL THEN 1 ELSE 0 END AS is_current,
       storage_code
FROM s

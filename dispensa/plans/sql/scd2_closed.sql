-- Closed-style type-2 customer dimension.
WITH cv AS (SELECT DISTINCT * FROM customer_versions),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at, updated_at, row_hash) AS version FROM cv),
s AS (SELECT *, CASE WHEN version = 1 THEN least(DATE '1970-01-01', CAST(created_at AS DATE)) ELSE CAST(created_at AS DATE) END AS valid_from FROM n)
SELECT customer_id, CAST(version AS INTEGER) AS version, valid_from,
       coalesce(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version),
                CASE WHEN updated_at <> created_at THEN CAST(updated_at AS DATE) ELSE DATE '9999-12-31' END) AS valid_to,
       CASE WHEN coalesce(lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version),
                CASE WHEN updated_at <> created_at THEN CAST(updated_at AS DATE) ELSE DATE '9999-12-31' END) = DATE '9999-12-31'
            THEN 1 ELSE 0 END AS is_current,
       customer_name
FROM s

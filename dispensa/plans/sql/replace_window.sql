-- Daily line counts: the table built from rows created before 2025-11-01, with 2025-11-02..2025-12-31 recomputed from all rows.
WITH o_old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                              FROM order_versions WHERE created_at < TIMESTAMP '2025-11-01') WHERE rn = 1 AND is_active = 1),
l_old AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                         FROM order_line_versions WHERE created_at < TIMESTAMP '2025-11-01') WHERE rn = 1 AND is_active = 1),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                     FROM order_versions) WHERE rn = 1 AND is_active = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
                     FROM order_line_versions) WHERE rn = 1 AND is_active = 1),
old AS (SELECT CAST(o_old.created AS DATE) AS stat_date, count(*) AS line_count FROM l_old JOIN o_old USING (order_id)
        WHERE o_old.created IS NOT NULL GROUP BY 1),
new AS (SELECT CAST(o.created AS DATE) AS stat_date, count(*) AS line_count FROM l JOIN o USING (order_id)
        WHERE o.created IS NOT NULL GROUP BY 1)
SELECT * FROM old WHERE stat_date < DATE '2025-11-02' OR stat_date > DATE '2025-12-31'
UNION ALL
SELECT * FROM new WHERE stat_date BETWEEN DATE '2025-11-02' AND DATE '2025-12-31'

WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, record_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
    FROM change_log
), current AS (
    SELECT * FROM newest WHERE rn = 1 AND is_active = 1
)
SELECT record_id AS dispatch_id, warehouse_id, vehicle_no, created, coalesce(is_printed, 0) AS is_printed, updated_at
FROM current
WHERE source_table = 'dispatches'

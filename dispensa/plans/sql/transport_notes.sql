WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, record_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
    FROM change_log
), current AS (
    SELECT * FROM newest WHERE rn = 1 AND is_active = 1
)
SELECT record_id AS note_id, dispatch_id, shipment_id, warehouse_id, owner_id,
       (SELECT unit_name FROM business_units u WHERE u.unit_id = c.owner_id) AS owner_name, company_name, signed, updated_at
FROM current c
WHERE source_table = 'transport_notes'

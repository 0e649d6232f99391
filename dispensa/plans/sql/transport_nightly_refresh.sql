WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, record_id ORDER BY created_at DESC, updated_at DESC, row_hash DESC) AS rn
    FROM change_log
), current AS (
    SELECT * FROM newest WHERE rn = 1 AND is_active = 1
), deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, source_table DESC) AS latest
    FROM current
    WHERE source_table IN ('deliveries_live', 'deliveries_archive')
), notes AS (
    SELECT *, row_number() OVER (PARTITION BY dispatch_id, shipment_id
                                 ORDER BY created_at DESC, updated_at DESC, record_id DESC) AS latest
    FROM current
    WHERE source_table = 'transport_notes' AND warehouse_id = 31 AND signed IS NOT NULL
), orders AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY created DESC NULLS LAST, record_id DESC) AS latest
    FROM current
    WHERE source_table = 'outbound_orders' AND out_mode = 1
), vans AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY created DESC NULLS LAST, record_id DESC) AS latest_van
    FROM deliveries
    WHERE latest = 1
)
SELECT n.dispatch_id, n.shipment_id, d.vehicle_no, d.warehouse_id, n.owner_id, n.company_name,
       coalesce(o.department, 'other') AS department, d.created, o.printed, v.loaded, v.signed
FROM notes n
JOIN current d ON d.source_table = 'dispatches' AND d.record_id = n.dispatch_id AND d.warehouse_id = 31 AND d.is_printed = 1
JOIN orders o ON o.shipment_id = n.shipment_id AND o.latest = 1
JOIN vans v ON v.shipment_id = n.shipment_id AND v.latest_van = 1
WHERE n.latest = 1 AND d.created >= TIMESTAMP '2025-11-02' AND d.created < TIMESTAMP '2026-01-01'

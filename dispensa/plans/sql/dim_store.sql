WITH units AS (
    -- Business units with city, province and region filled from the unit name and other units.
    WITH u AS (SELECT * FROM business_units WHERE is_unit = 1),
    c AS (SELECT u.*, coalesce(u.city, (SELECT b.city FROM business_units b WHERE b.city IS NOT NULL AND contains(u.unit_name, b.city)
                                          ORDER BY length(b.city) DESC, b.city LIMIT 1)) AS city_res FROM u),
    p AS (SELECT c.*, coalesce(c.province, (SELECT min(b.province) FROM business_units b WHERE b.city = c.city_res)) AS province_res FROM c)
    SELECT unit_id, unit_name, city_res AS city, province_res AS province,
           coalesce(region_code, (SELECT min(b.region_code) FROM business_units b WHERE b.province = p.province_res)) AS region_code,
           parent_id AS legal_parent_id
    FROM p
), versions AS (
    SELECT *, row_number() OVER w AS version,
           CASE WHEN row_number() OVER w = 1 THEN DATE '1970-01-01' ELSE CAST(created_at AS DATE) END AS valid_from
    FROM (SELECT DISTINCT * FROM change_log WHERE source_table = 'stores')
    WINDOW w AS (PARTITION BY record_id ORDER BY created_at, updated_at, row_hash)
)
SELECT v.record_id AS store_id, v.version, v.valid_from,
       coalesce(lead(v.valid_from) OVER n, CASE WHEN v.updated_at <> v.created_at THEN CAST(v.updated_at AS DATE)
                                                ELSE DATE '9999-12-31' END) AS valid_to,
       CASE WHEN lead(v.valid_from) OVER n IS NULL AND v.updated_at = v.created_at THEN 1 ELSE 0 END AS is_current,
       v.store_name, coalesce(trim(v.store_type), 'unclassified') AS store_type, v.tax_no, v.branch_tax_no, v.unit_id,
       coalesce(u.unit_name, 'UNKNOWN') AS unit_name, coalesce(u.province, 'UNKNOWN') AS province,
       coalesce(u.city, 'UNKNOWN') AS city
FROM versions v
LEFT JOIN units u ON u.unit_id = v.unit_id
WINDOW n AS (PARTITION BY v.record_id ORDER BY v.version)

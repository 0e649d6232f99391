-- Business units with city, province and region filled from the unit name and other units.
WITH u AS (SELECT * FROM business_units WHERE is_unit = 1),
c AS (SELECT u.*, coalesce(u.city, (SELECT b.city FROM business_units b WHERE b.city IS NOT NULL AND contains(u.unit_name, b.city)
                                      ORDER BY length(b.city) DESC, b.city LIMIT 1)) AS city_res FROM u),
p AS (SELECT c.*, coalesce(c.province, (SELECT min(b.province) FROM business_units b WHERE b.city = c.city_res)) AS province_res FROM c)
SELECT unit_id, unit_name, city_res AS city, province_res AS province,
       coalesce(region_code, (SELECT min(b.region_code) FROM business_units b WHERE b.province = p.province_res)) AS region_code,
       parent_id AS legal_parent_id
FROM p

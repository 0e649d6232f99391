-- Nearest business unit among the parent, grandparent and great-grandparent of every node.
SELECT n.unit_id,
       CASE WHEN p1.is_unit = 1 THEN p1.unit_id WHEN p2.is_unit = 1 THEN p2.unit_id WHEN p3.is_unit = 1 THEN p3.unit_id END AS owner_unit_id,
       CASE WHEN p1.is_unit = 1 THEN 1 WHEN p2.is_unit = 1 THEN 2 WHEN p3.is_unit = 1 THEN 3 END AS depth
FROM business_units n
LEFT JOIN business_units p1 ON p1.unit_id = n.parent_id
LEFT JOIN business_units p2 ON p2.unit_id = p1.parent_id
LEFT JOIN business_units p3 ON p3.unit_id = p2.parent_id

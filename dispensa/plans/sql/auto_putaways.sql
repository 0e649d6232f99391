-- Inbound lines shelved by the automated store.
SELECT DISTINCT inbound_line_id, auto_location_id, warehouse_id, owner_id, product_id, auto_shelved, cases, loose,
       CASE WHEN cases > 0 THEN 1 ELSE 0 END AS case_lines, CASE WHEN loose > 0 THEN 1 ELSE 0 END AS loose_lines,
       CAST(trunc(epoch(auto_shelved - inspected) / 60) AS BIGINT) AS minutes
FROM inbound_lines WHERE auto_location_id IS NOT NULL

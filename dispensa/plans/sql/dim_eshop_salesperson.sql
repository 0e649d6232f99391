-- Salesperson assignment intervals intersected with the customer's enrolment.
WITH e AS (SELECT unit_id, customer_id, min(created_at) AS vf, CASE WHEN bool_or(is_active = 1) THEN NULL ELSE max(updated_at) END AS vt
           FROM web_listings WHERE kind = 'customer' GROUP BY ALL),
a AS (SELECT s.*, CASE WHEN s.is_active = 1 THEN NULL ELSE
             (SELECT min(t.updated_at) FROM web_listings t WHERE t.kind = 'salesperson' AND t.unit_id = s.unit_id AND t.customer_id = s.customer_id) END AS a_end
      FROM web_listings s WHERE s.kind = 'salesperson'),
x AS (SELECT a.unit_id, a.customer_id, a.salesperson_id, greatest(a.created_at, e.vf) AS valid_from,
             CASE WHEN a.a_end IS NULL THEN e.vt WHEN e.vt IS NULL THEN a.a_end ELSE least(a.a_end, e.vt) END AS valid_to
      FROM a JOIN e ON e.unit_id = a.unit_id AND e.customer_id = a.customer_id)
SELECT DISTINCT * FROM x WHERE valid_to IS NULL OR valid_from < valid_to

-- Settlement headers from the newest current line, with totals over all current lines.
WITH c AS (SELECT DISTINCT ON (settlement_line_id) * FROM settlement_lines ORDER BY settlement_line_id, created_at DESC, updated_at DESC), a AS (SELECT * FROM c WHERE is_active = 1),
h AS (SELECT DISTINCT ON (settlement_id) * FROM a ORDER BY settlement_id, created_at DESC, updated_at DESC, settlement_line_id DESC),
t AS (SELECT settlement_id, count(*) AS line_count, sum(amount) AS amount, sum(net_amount) AS net_amount FROM a GROUP BY settlement_id)
SELECT settlement_id, coalesce(settle_created, settle_confirmed) AS created, settle_confirmed AS confirmed, clerk_id,
       CASE settle_status WHEN 1 THEN 'confirmed' WHEN 2 THEN 'draft' WHEN 3 THEN 'void' ELSE 'UNKNOWN' END AS status_label,
       line_count, t.amount, t.net_amount
FROM h JOIN t USING (settlement_id)

-- Receipt headers from the newest current line, with totals over all current lines.
WITH c AS (SELECT DISTINCT ON (receipt_line_id) * FROM receipt_lines ORDER BY receipt_line_id, created_at DESC, updated_at DESC), a AS (SELECT * FROM c WHERE is_active = 1),
h AS (SELECT DISTINCT ON (receipt_id) * FROM a ORDER BY receipt_id, created_at DESC, updated_at DESC, receipt_line_id DESC),
t AS (SELECT receipt_id, min(applied) AS first_applied, count(*) AS line_count, sum(amount) AS amount FROM a GROUP BY receipt_id)
SELECT receipt_id, receipt_confirmed AS confirmed,
       CASE method WHEN 1 THEN 'advance' WHEN 2 THEN 'cash' WHEN 3 THEN 'arrears' ELSE 'UNKNOWN' END AS payment_type,
       CASE WHEN receipt_status = 1 THEN 'confirmed' WHEN receipt_status IN (0, 2) THEN 'void' ELSE 'UNKNOWN' END AS status_label,
       CASE WHEN is_insurance = 1 THEN 1 ELSE 0 END AS is_insurance, first_applied, line_count, t.amount
FROM h JOIN t USING (receipt_id)

-- Distinct boxes, their sorted list, cases and movements per picking wave.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id)

SELECT wave_id, count(DISTINCT box_no) AS boxes,
       coalesce(array_to_string(list_sort(list_distinct(list(box_no))), ','), '') AS box_list,
       CAST(coalesce(sum(cases), 0) AS DECIMAL(26,6)) AS cases, count(*) AS movements
FROM d WHERE wave_id IS NOT NULL GROUP BY wave_id

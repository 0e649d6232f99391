-- Trace scans with direction and the numeric source id.
WITH d AS (SELECT DISTINCT ON (movement_id) * FROM stock_moves ORDER BY movement_id)

SELECT movement_id, CASE WHEN is_out = 1 THEN 'out' ELSE 'in' END AS direction,
       CASE WHEN trace_ref IS NULL THEN task_id
            WHEN regexp_full_match(regexp_replace(trace_ref, '[\r\n\t]', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trace_ref, '[\r\n\t]', '', 'g') AS BIGINT) END AS source_id
FROM d

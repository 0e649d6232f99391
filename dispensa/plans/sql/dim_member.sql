WITH versions AS (
    SELECT *, row_number() OVER w AS version,
           CASE WHEN row_number() OVER w = 1 THEN DATE '1970-01-01' ELSE CAST(created_at AS DATE) END AS valid_from
    FROM (SELECT DISTINCT * FROM change_log WHERE source_table = 'members')
    WINDOW w AS (PARTITION BY record_id ORDER BY created_at, updated_at, row_hash)
), cards AS (
    SELECT record_id, card_type_name, row_number() OVER (PARTITION BY record_id ORDER BY created_at DESC, updated_at DESC,
                                                         row_hash DESC) AS latest
    FROM change_log
    WHERE source_table = 'card_types'
)
SELECT v.record_id AS member_id, v.version, v.valid_from,
       coalesce(lead(v.valid_from) OVER (PARTITION BY v.record_id ORDER BY v.version), DATE '9999-12-31') AS valid_to,
       v.member_name, v.card_no, v.card_type_id, c.card_type_name
FROM versions v
LEFT JOIN cards c ON c.record_id = v.card_type_id AND c.latest = 1

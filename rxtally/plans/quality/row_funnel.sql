WITH met AS (
    SELECT 'booking' AS feed,
           CASE WHEN subtotal THEN 'subtotal'
                WHEN b.patient IS NULL OR b.day IS NULL THEN 'rejected'
                ELSE coalesce(state, 'repeat') END AS fate, 1 AS one
    FROM parsed_bookings b
    LEFT JOIN booking_states USING (src_seq, src_row)
    UNION ALL
    SELECT 'register',
           CASE WHEN l.day IS NULL THEN 'rejected' WHEN v.day IS NULL THEN 'repeat'
                WHEN c.day IS NULL THEN 'unfinished' WHEN compliant THEN 'compliant'
                ELSE 'not_compliant' END, 1
    FROM register_rows
    LEFT JOIN usable_lines l USING (src_seq, src_row)
    LEFT JOIN prescription_visits v USING (src_seq, src_row)
    LEFT JOIN visit_compliance c USING (src_seq, src_row)
), fates AS (
    SELECT 'booking' AS feed,
           unnest(['subtotal', 'rejected', 'repeat', 'no_show', 'void', 'active']) AS fate
    UNION ALL
    SELECT 'register', unnest(['rejected', 'repeat', 'unfinished', 'compliant', 'not_compliant'])
)
SELECT feed, fate, count(one) AS row_count
FROM fates
LEFT JOIN met USING (feed, fate)
GROUP BY feed, fate

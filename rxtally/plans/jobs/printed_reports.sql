-- The rows of the four published reports, for whatever the two feeds hold.
SELECT 'report_missing_booking' AS report, department,
       row_number() OVER (PARTITION BY department ORDER BY src_seq, src_row) AS position,
       unit AS c1, CAST(day AS VARCHAR) AS c2, insurance_id AS c3, patient AS c4
FROM prescription_visits
WHERE day >= DATE '2024-03-28' AND patient NOT IN (SELECT patient FROM active_cabinet_bookings)
UNION ALL
SELECT 'report_unmarked_attendance', '', row_number() OVER (ORDER BY src_seq, src_row),
       site, cabinet, patient, slot_label
FROM unmarked_bookings
UNION ALL
SELECT 'report_unit_compliance', '', row_number() OVER (ORDER BY unit),
       unit, CAST(total AS VARCHAR), CAST(compliant AS VARCHAR), CAST(pct AS VARCHAR)
FROM report_unit_compliance
UNION ALL
SELECT 'report_indicator_dashboard', '', position, division, value, NULL, NULL
FROM report_indicator_dashboard

SELECT v.src_seq, v.src_row, unit, patient, v.day, b.day AS booked_day, b.cabinet,
       CAST(b.day - v.day AS INT) AS offset_days
FROM visit_compliance v
LEFT JOIN active_cabinet_bookings b USING (patient)
WHERE NOT compliant
QUALIFY row_number() OVER (PARTITION BY v.src_seq, v.src_row ORDER BY abs(b.day - v.day), b.day) = 1

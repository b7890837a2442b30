SELECT v.src_seq, v.src_row, department, unit, patient, day, doctor, category_code,
       b.slot_ts IS NOT NULL AS compliant, b.cabinet, b.slot_ts
FROM prescription_visits v
LEFT JOIN active_cabinet_bookings b USING (patient, day)
WHERE day < DATE '2024-03-28'

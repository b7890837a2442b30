SELECT patient, day, cabinet, department, min(slot_ts) AS slot_ts
FROM clean_bookings
JOIN (SELECT DISTINCT patient, day, department FROM usable_lines) USING (patient, day)
WHERE status = 'Неявка' AND cabinet IS NOT NULL AND day < DATE '2024-03-28'
GROUP BY patient, day, cabinet, department

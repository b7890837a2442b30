SELECT patient, day, kept.status AS kept_status, b.src_seq, b.src_row, b.cabinet,
       b.status AS hidden_status,
       (SELECT count(*) FROM prescription_visits v WHERE v.patient = b.patient AND v.day = b.day)
           AS visits
FROM booking_states kept
JOIN clean_bookings b USING (patient, day)
WHERE day < DATE '2024-03-28' AND state <> 'active'
  AND b.status NOT IN ('Неявка', 'Запись отменена', 'Запись перенесена')
QUALIFY row_number() OVER (PARTITION BY patient, day ORDER BY b.src_seq, b.src_row) = 1

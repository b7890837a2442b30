-- No-shows with a visit that day, once per visit, with their read order.
SELECT b.src_seq, b.src_row, site, cabinet, patient,
       replace(strftime(slot_ts, '%Y-%m-%d %H:%M'), ' 00:00', ' вне расписания') AS slot_label
FROM booking_states b
JOIN prescription_visits USING (patient, day)
WHERE state = 'no_show'

SELECT src_seq, src_row, site, cabinet, patient, slot_ts, day, status
FROM parsed_bookings
WHERE NOT subtotal AND patient IS NOT NULL AND day IS NOT NULL

SELECT patient, day, src_seq, src_row, site, cabinet, slot_ts, status
FROM booking_states
WHERE state = 'active'

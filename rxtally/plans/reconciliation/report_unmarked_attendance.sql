SELECT site, cabinet, patient, slot_label
FROM unmarked_bookings

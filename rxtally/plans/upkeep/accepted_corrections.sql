-- Each correction that names a booking, once.
SELECT DISTINCT correction_id, site, cabinet, patient_raw, slot_raw, status, changed_at
FROM booking_corrections
WHERE cabinet IS NOT NULL AND patient_raw IS NOT NULL AND slot_raw IS NOT NULL

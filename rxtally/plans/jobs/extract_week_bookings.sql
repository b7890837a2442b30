SELECT src_seq, src_row, site, cabinet, patient_raw, slot_raw, status,
       '25.03.2024_28.03.2024' AS request_range
FROM parsed_bookings
WHERE day BETWEEN DATE '2024-03-25' AND DATE '2024-03-28'
  AND cabinet IN (SELECT cabinet FROM cabinets WHERE prescribing)

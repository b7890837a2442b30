-- Every booking row with its patient and time, null where it has none.
SELECT b.*,
       coalesce(regexp_matches(lower(site), 'максимум|итог|среднее|количество'), false) AS subtotal,
       upper(string_split(patient_raw, ' ')[2] || ' ' || string_split(patient_raw, ' ')[3] || ' '
             || replace(string_split(patient_raw, ' ')[4], ',', '')) AS patient,
       moment AS slot_ts,
       day
FROM booking_rows b
LEFT JOIN readable_dates ON date_text = slot_raw

WITH faults AS (
    SELECT 'booking' AS feed, src_seq, src_row, patient_raw, slot_raw AS date_raw,
           CASE WHEN patient_raw IS NULL THEN 'no_patient' WHEN patient IS NULL THEN 'short_name'
                WHEN slot_raw IS NULL THEN 'no_date' WHEN day IS NULL THEN 'bad_date' END AS reason
    FROM parsed_bookings
    WHERE NOT subtotal
    UNION ALL
    SELECT 'register', src_seq, src_row, patient_raw, issued_raw,
           CASE WHEN patient_raw IS NULL THEN 'no_patient'
                WHEN issued_raw IS NULL THEN 'no_date' WHEN day IS NULL THEN 'bad_date' END
    FROM register_rows
    LEFT JOIN readable_dates ON date_text = issued_raw
)
SELECT feed, src_seq, src_row, reason,
       CASE WHEN reason IN ('no_patient', 'short_name') THEN patient_raw ELSE date_raw END
           AS bad_value
FROM faults
WHERE reason IS NOT NULL

WITH forms AS (
    SELECT patient_raw,
           array_to_string(regexp_extract_all(
               translate(upper(nfc_normalize(split_part(patient_raw, ',', 1))),
                         'ЁABCEHKMOPTX', 'ЕАВСЕНКМОРТХ'),
               '[А-ЯA-Z]+'), ' ') AS loose
    FROM (SELECT patient_raw FROM booking_rows UNION SELECT patient_raw FROM register_rows)
), booked AS (
    SELECT DISTINCT loose, day, true AS found
    FROM active_cabinet_bookings
    JOIN booking_rows USING (src_seq, src_row)
    JOIN forms USING (patient_raw)
    WHERE loose <> ''
)
SELECT v.unit, count(*) AS total, count(*) FILTER (v.compliant) AS compliant,
       count(*) FILTER (found AND NOT v.compliant) AS recovered,
       CAST(round_even(100 * count(*) FILTER (found OR v.compliant) / count(*), 0) AS INT)
           AS pct_loose
FROM visit_compliance v
JOIN register_rows USING (src_seq, src_row)
JOIN forms USING (patient_raw)
LEFT JOIN booked USING (loose, day)
GROUP BY v.unit

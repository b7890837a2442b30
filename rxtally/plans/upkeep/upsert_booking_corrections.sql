WITH winners AS (
    SELECT * FROM accepted_corrections
    QUALIFY row_number() OVER (
        PARTITION BY cabinet, patient_raw, slot_raw ORDER BY changed_at DESC, correction_id DESC) = 1
)
SELECT src_seq, src_row, correction_id,
       CASE WHEN src_seq IS NULL THEN w.site ELSE b.site END AS site,
       cabinet, patient_raw, slot_raw,
       CASE WHEN correction_id IS NULL THEN b.status ELSE w.status END AS status
FROM booking_rows b
FULL JOIN winners w USING (cabinet, patient_raw, slot_raw)

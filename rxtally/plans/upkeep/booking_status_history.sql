WITH entries AS (
    (SELECT cabinet, patient_raw, slot_raw, status, CAST(NULL AS TIMESTAMP) AS valid_from
     FROM booking_rows
     SEMI JOIN accepted_corrections USING (cabinet, patient_raw, slot_raw)
     QUALIFY row_number() OVER (
         PARTITION BY cabinet, patient_raw, slot_raw ORDER BY src_seq, src_row) = 1)
    UNION ALL
    (SELECT cabinet, patient_raw, slot_raw, status, changed_at
     FROM accepted_corrections
     QUALIFY row_number() OVER (
         PARTITION BY cabinet, patient_raw, slot_raw, changed_at ORDER BY correction_id DESC) = 1)
), changes AS (
    SELECT * FROM entries
    WINDOW booking AS (PARTITION BY cabinet, patient_raw, slot_raw ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER booking = 1 OR status IS DISTINCT FROM lag(status) OVER booking
)
SELECT cabinet, patient_raw, slot_raw, CAST(row_number() OVER booking AS INT) AS version, status,
       valid_from, lead(valid_from) OVER booking AS valid_to
FROM changes
WINDOW booking AS (PARTITION BY cabinet, patient_raw, slot_raw ORDER BY valid_from NULLS FIRST)

SELECT cabinet, patient_raw, slot_raw, status, changed_at, correction_id,
       count(*) OVER (PARTITION BY cabinet, patient_raw, slot_raw) AS changes
FROM accepted_corrections
QUALIFY row_number() OVER (
    PARTITION BY cabinet, patient_raw, slot_raw ORDER BY changed_at DESC, correction_id DESC) = 1

-- Register rows with a patient and a readable date.
SELECT r.*, upper(patient_raw) AS patient, day
FROM register_rows r
JOIN readable_dates ON date_text = issued_raw
WHERE patient_raw IS NOT NULL

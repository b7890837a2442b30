SELECT department,
       row_number() OVER (PARTITION BY department ORDER BY src_seq, src_row) AS position,
       nullif(unit, '') AS unit, nullif(issued_raw, '') AS issued_raw,
       nullif(insurance_id, '') AS insurance_id, nullif(patient_raw, '') AS patient_raw
FROM register_rows
WHERE department IN (SELECT department FROM read_org_manifest)

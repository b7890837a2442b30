SELECT src_seq, src_row, department, unit, patient, day, insurance_id, doctor, category_code,
       count(*) OVER (PARTITION BY department, patient, issued_raw) AS line_count
FROM usable_lines
QUALIFY row_number() OVER (
    PARTITION BY department, patient, issued_raw ORDER BY src_seq, src_row) = 1

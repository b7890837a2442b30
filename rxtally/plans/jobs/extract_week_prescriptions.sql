SELECT src_seq, src_row, department,
       row_number() OVER (PARTITION BY department ORDER BY unit_seq, src_seq, src_row) AS position,
       unit, rx_number, issued_raw, insurance_id, patient_raw
FROM register_rows
JOIN listed_units USING (department, unit)
JOIN readable_dates ON date_text = issued_raw
WHERE day BETWEEN DATE '2024-03-25' AND DATE '2024-03-28'

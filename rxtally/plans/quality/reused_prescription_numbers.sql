SELECT rx_number, count(*) AS line_count, count(DISTINCT unit) AS unit_count,
       count(DISTINCT (upper(patient_raw), day, upper(drug))) AS versions,
       CASE WHEN versions = 1 THEN 'double_entry' ELSE 'conflict' END AS kind
FROM register_rows
LEFT JOIN readable_dates ON date_text = issued_raw
WHERE rx_number IS NOT NULL
GROUP BY rx_number
HAVING count(*) >= 2

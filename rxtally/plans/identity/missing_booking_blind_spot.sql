SELECT v.src_seq, v.src_row, department, unit, patient, v.day,
       max(b.day) FILTER (b.day < v.day) AS last_booked,
       min(b.day) FILTER (b.day > v.day) AS next_booked
FROM prescription_visits v
JOIN active_cabinet_bookings b USING (patient)
WHERE v.day >= DATE '2024-03-28'
GROUP BY ALL
HAVING NOT bool_or(b.day = v.day)

SELECT patient, b.day, site, cabinet, slot_ts, min(v.day) FILTER (v.day > b.day) AS next_visit_day
FROM active_cabinet_bookings b
LEFT JOIN prescription_visits v USING (patient)
WHERE b.day < DATE '2024-03-28'
GROUP BY ALL
HAVING count(*) FILTER (v.day = b.day) = 0

SELECT department, unit, day AS issue_date, insurance_id, patient
FROM prescription_visits
WHERE day >= DATE '2024-03-28' AND patient NOT IN (SELECT patient FROM active_cabinet_bookings)

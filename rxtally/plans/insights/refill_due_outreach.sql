WITH days AS (
    SELECT patient, day, unit FROM prescription_visits
    WHERE day <= DATE '2024-03-28'
    QUALIFY row_number() OVER (PARTITION BY patient, day ORDER BY src_seq, src_row) = 1
), gaps AS (
    SELECT *, CAST(day - lag(day) OVER (PARTITION BY patient ORDER BY day) AS INT) AS gap FROM days
)
SELECT patient, arg_max(unit, day) AS unit, max(day) AS last_day,
       quantile_disc(gap, 0.5) AS usual_gap, last_day + usual_gap AS due_day
FROM gaps
WHERE patient NOT IN (SELECT patient FROM active_cabinet_bookings WHERE day > DATE '2024-03-28')
GROUP BY patient
HAVING count(*) >= 3 AND due_day BETWEEN DATE '2024-03-29' AND DATE '2024-04-04'

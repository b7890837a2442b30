WITH cases AS (
    SELECT b.cabinet, s.day,
           (SELECT min(changed_at)::DATE FROM accepted_corrections c
            WHERE c.cabinet = b.cabinet AND c.patient_raw = b.patient_raw AND c.slot_raw = b.slot_raw
              AND c.status NOT IN ('Неявка', 'Запись отменена', 'Запись перенесена')) - s.day AS wait
    FROM booking_states s
    JOIN booking_rows b USING (src_seq, src_row)
    SEMI JOIN prescription_visits USING (patient, day)
    WHERE state = 'no_show' AND b.cabinet IS NOT NULL
)
SELECT cabinet, count(*) AS cases, count(wait) AS resolved, median(wait) AS median_wait,
       min(day) FILTER (wait IS NULL) AS oldest_open
FROM cases
GROUP BY cabinet

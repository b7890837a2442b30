WITH failures AS (
    SELECT unit,
           CASE WHEN status = 'Неявка' THEN 'marked_absent'
                WHEN status = 'Запись отменена' THEN 'cancelled'
                WHEN status = 'Запись перенесена' THEN 'rescheduled'
                WHEN state IS NOT NULL THEN 'no_status'
                WHEN patient IN (SELECT patient FROM active_cabinet_bookings) THEN 'other_day'
                ELSE 'not_booked' END AS reason
    FROM visit_compliance
    LEFT JOIN booking_states USING (patient, day)
    WHERE NOT compliant
)
SELECT unit, reason, count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY unit) AS share
FROM failures
GROUP BY unit, reason

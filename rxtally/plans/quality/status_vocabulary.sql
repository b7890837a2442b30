SELECT status, count(*) AS bookings, count(DISTINCT cabinet) AS cabinet_count,
       min(day) AS first_day, max(day) AS last_day,
       CASE WHEN status = 'Неявка' THEN 'absent'
            WHEN status IN ('Запись отменена', 'Запись перенесена') THEN 'void'
            ELSE 'valid' END AS treated_as,
       treated_as = 'valid'
           AND lower(trim(status, ' ')) IN ('неявка', 'запись отменена', 'запись перенесена')
           AS lookalike
FROM clean_bookings
WHERE status IS NOT NULL
GROUP BY status

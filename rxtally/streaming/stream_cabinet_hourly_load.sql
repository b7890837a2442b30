SELECT cabinet, date_trunc('hour', slot_ts) AS hour_start,
       count(DISTINCT (patient, slot_ts)) AS bookings
FROM clean_bookings
WHERE cabinet IS NOT NULL AND strftime(slot_ts, '%H:%M') <> '00:00'
  AND (status IS NULL OR status NOT IN ('Запись отменена', 'Запись перенесена'))
GROUP BY cabinet, hour_start

SELECT cabinet, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS bookings,
       count(*) FILTER (state = 'active') AS active,
       count(*) FILTER (state = 'no_show') AS no_shows,
       count(*) FILTER (state = 'void') AS voided,
       count(*) FILTER (state = 'active' AND strftime(slot_ts, '%H:%M') = '00:00') AS off_schedule,
       count(*) FILTER (state = 'no_show' AND prescribed) AS unmarked,
       (no_shows - unmarked) / nullif(active + no_shows, 0) AS true_no_show_rate
FROM booking_states
LEFT JOIN (SELECT DISTINCT patient, day, true AS prescribed FROM prescription_visits)
    USING (patient, day)
WHERE day < DATE '2024-03-28' AND cabinet IS NOT NULL
GROUP BY cabinet, week_start

WITH marks AS (
    SELECT patient, day, status FROM clean_bookings
    UNION ALL
    SELECT upper(words[2] || ' ' || words[3] || ' ' || replace(words[4], ',', '')), day, status
    FROM (SELECT *, string_split(patient_raw, ' ') AS words FROM booking_corrections)
    JOIN readable_dates ON date_text = slot_raw
    WHERE site IS NULL OR NOT regexp_matches(lower(site), 'максимум|итог|среднее|количество')
), closing AS (
    SELECT patient, day FROM marks
    WHERE status NOT IN ('Запись отменена', 'Запись перенесена')
      AND (status <> 'Неявка' OR day >= DATE '2024-03-28')
)
SELECT department, patient, day, count(*) AS line_count, min(landed_at) AS opened_at
FROM usable_lines
ANTI JOIN closing USING (patient, day)
GROUP BY department, patient, day

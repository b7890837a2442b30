WITH kept AS (
    SELECT patient, day, status FROM clean_bookings
    SEMI JOIN extract_week_bookings USING (src_seq, src_row)
    QUALIFY row_number() OVER (PARTITION BY patient, day ORDER BY src_seq, src_row) = 1
), visits AS (
    SELECT patient, day, unit FROM usable_lines
    SEMI JOIN extract_week_prescriptions USING (src_seq, src_row)
    WHERE day < DATE '2024-03-28'
    QUALIFY row_number() OVER (
        PARTITION BY department, patient, issued_raw ORDER BY src_seq, src_row) = 1
)
SELECT coalesce(d.division, 'Всего') AS division, count(*) AS total,
       count(*) FILTER (status NOT IN ('Неявка', 'Запись отменена', 'Запись перенесена'))
           AS compliant,
       CAST(round_even(compliant / nullif(total, 0) * 100, 0) AS INT) AS pct,
       CASE WHEN pct < 40 THEN 0 WHEN pct < 60 THEN 1 WHEN pct <= 70 THEN 3 WHEN pct > 70 THEN 5
       END AS points
FROM visits
JOIN unit_divisions d USING (unit)
LEFT JOIN kept USING (patient, day)
GROUP BY ROLLUP (d.division)

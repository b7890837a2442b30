WITH runs AS (
    SELECT CAST(moment AS DATE) AS run_date, run_date - 1 AS period_end,
           CAST(date_trunc('week', period_end) AS DATE) AS period_start
    FROM generate_series(DATE '2024-01-02', DATE '2024-03-28', INTERVAL 1 DAY) AS days(moment)
), kept AS (
    SELECT run_date, patient, day, status
    FROM parsed_bookings
    JOIN runs ON day BETWEEN period_start AND period_end AND landed_at::DATE <= run_date
    WHERE NOT subtotal
    QUALIFY row_number() OVER (PARTITION BY run_date, patient, day ORDER BY src_seq, src_row) = 1
), visits AS (
    SELECT DISTINCT run_date, department, patient, issued_raw, day
    FROM usable_lines
    JOIN runs ON day BETWEEN period_start AND period_end AND landed_at::DATE <= run_date
)
SELECT run_date, period_start, period_end, count(patient) AS total,
       count(*) FILTER (status NOT IN ('Неявка', 'Запись отменена', 'Запись перенесена'))
           AS compliant,
       CAST(round_even(compliant / nullif(total, 0) * 100, 0) AS INT) AS pct
FROM runs
LEFT JOIN visits USING (run_date)
LEFT JOIN kept USING (run_date, patient, day)
GROUP BY run_date, period_start, period_end

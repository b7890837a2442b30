WITH kept AS (
    SELECT unit, patient, day FROM usable_lines
    WHERE day < DATE '2024-03-28'
    QUALIFY rx_number IS NULL
         OR row_number() OVER (PARTITION BY rx_number ORDER BY src_seq, src_row) = 1
), counts AS (
    SELECT coalesce(d.division, 'Всего') AS division,
           count(*) AS prescriptions, count(slot_ts) AS compliant
    FROM kept
    JOIN unit_divisions d USING (unit)
    LEFT JOIN active_cabinet_bookings USING (patient, day)
    GROUP BY ROLLUP (d.division)
)
SELECT division, prescriptions, c.compliant,
       CAST(round_even(c.compliant / prescriptions * 100, 0) AS INT) AS line_pct, pct AS visit_pct
FROM counts c
LEFT JOIN report_indicator_score USING (division)
WHERE prescriptions > 0

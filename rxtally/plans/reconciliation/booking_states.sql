SELECT patient, day, src_seq, src_row, site, cabinet, slot_ts,
       CASE WHEN b.status = 'Неявка' AND day >= DATE '2024-03-28' THEN 'Запланирован'
            ELSE b.status END AS status,
       CASE WHEN b.status = 'Неявка' AND day < DATE '2024-03-28' THEN 'no_show'
            WHEN b.status IS NULL OR b.status IN ('Запись отменена', 'Запись перенесена') THEN 'void'
            ELSE 'active' END AS state
FROM clean_bookings b
QUALIFY row_number() OVER (PARTITION BY patient, day ORDER BY src_seq, src_row) = 1

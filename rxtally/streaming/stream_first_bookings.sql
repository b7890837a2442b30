SELECT patient, day, src_seq, src_row, cabinet, status,
       count(*) OVER (PARTITION BY patient, day) AS seen
FROM clean_bookings
QUALIFY row_number() OVER (PARTITION BY patient, day ORDER BY src_seq, src_row) = 1

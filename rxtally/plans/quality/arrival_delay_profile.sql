WITH delays AS (
    SELECT 'booking' AS feed, cabinet AS source, greatest(landed_at::DATE - day, 0) AS delay
    FROM parsed_bookings
    SEMI JOIN clean_bookings USING (src_seq, src_row)
    WHERE cabinet IS NOT NULL
    UNION ALL
    SELECT 'register', unit, greatest(landed_at::DATE - day, 0) FROM usable_lines
)
SELECT feed, source, count(*) AS row_count, count(*) FILTER (delay >= 1) AS late_rows,
       CAST(list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS INT) AS p99_days,
       CAST(max(delay) AS INT) AS max_days
FROM delays
GROUP BY feed, source

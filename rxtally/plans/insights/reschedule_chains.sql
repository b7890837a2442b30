WITH slots AS (
    SELECT patient, slot_ts, day, status,
           dense_rank() OVER (PARTITION BY patient ORDER BY slot_ts) AS place
    FROM clean_bookings
    QUALIFY row_number() OVER (PARTITION BY patient, slot_ts ORDER BY src_seq, src_row) = 1
), moved AS (
    SELECT *, place - row_number() OVER (PARTITION BY patient ORDER BY slot_ts) AS chain
    FROM slots
    WHERE status = 'Запись перенесена'
), chains AS (
    SELECT patient, min(slot_ts) AS first_slot, count(*) AS moves, max(place) + 1 AS place
    FROM moved
    GROUP BY patient, chain
)
SELECT patient, first_slot, moves, slot_ts AS outcome_slot, status AS outcome_status,
       CAST(day - first_slot::DATE AS INT) AS days_lost
FROM chains
LEFT JOIN slots USING (patient, place)

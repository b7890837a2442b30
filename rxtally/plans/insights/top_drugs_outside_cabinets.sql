WITH drugs AS (
    SELECT division, upper(l.drug) AS drug, count(*) FILTER (slot_ts IS NULL) AS outside_lines,
           outside_lines / count(*) AS outside_share,
           coalesce(sum(quantity) FILTER (slot_ts IS NULL AND quantity > 0), 0) AS outside_quantity
    FROM usable_lines l
    JOIN unit_divisions USING (unit)
    LEFT JOIN active_cabinet_bookings USING (patient, day)
    WHERE day < DATE '2024-03-28' AND l.drug IS NOT NULL
    GROUP BY division, upper(l.drug)
)
SELECT division,
       CAST(row_number() OVER (PARTITION BY division ORDER BY outside_lines DESC, drug) AS INT)
           AS position,
       drug, outside_lines, outside_share, outside_quantity
FROM drugs
WHERE outside_lines > 0
QUALIFY position <= 10

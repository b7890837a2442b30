WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY unit ORDER BY day) AS day_number
    FROM incremental_unit_day_counts
), low AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY unit ORDER BY day) AS streak
    FROM days
    WHERE 5 * compliant < 2 * total
)
SELECT unit, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS low_days,
       CAST(sum(total) AS BIGINT) AS total, CAST(sum(compliant) AS BIGINT) AS compliant
FROM low
GROUP BY unit, streak
HAVING count(*) >= 3

WITH lines AS (
    SELECT *, count(DISTINCT insurance_number) OVER (PARTITION BY patient, day) AS numbers_that_day
    FROM numbered_lines
)
SELECT patient, count(DISTINCT insurance_number) AS numbers, count(*) AS line_count,
       count(DISTINCT day) FILTER (numbers_that_day >= 2) AS shared_days
FROM lines
GROUP BY patient
HAVING numbers >= 2

WITH calendar AS (
    SELECT unit, unnest((SELECT list(day) FROM working_days)) AS day
    FROM (SELECT DISTINCT unit FROM prescription_visits)
), counts AS (
    SELECT unit, day, count(patient) AS visits,
           median(count(patient)) OVER (PARTITION BY unit) AS usual
    FROM calendar
    LEFT JOIN prescription_visits USING (unit, day)
    GROUP BY unit, day
)
SELECT unit, day, visits, usual,
       (visits - usual) / greatest(median(abs(visits - usual)) OVER (PARTITION BY unit), 1) AS score
FROM counts
QUALIFY abs(score) > 4

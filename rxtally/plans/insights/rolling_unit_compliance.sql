WITH calendar AS (
    SELECT unit,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-03-27', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT unit FROM visit_compliance)
)
SELECT c.unit, c.day,
       count(*) FILTER (v.day >= date_trunc('week', c.day)) AS week_total,
       count(*) FILTER (v.day >= date_trunc('week', c.day) AND compliant) AS week_compliant,
       count(v.day) AS total_28d, avg(compliant::INT) AS rate_28d
FROM calendar c
LEFT JOIN visit_compliance v ON v.unit = c.unit AND v.day BETWEEN c.day - 27 AND c.day
GROUP BY c.unit, c.day

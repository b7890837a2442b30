WITH counts AS (
    SELECT coalesce(d.division, 'Всего') AS division,
           count(*) AS total, count(*) FILTER (v.compliant) AS compliant
    FROM visit_compliance v
    JOIN unit_divisions d USING (unit)
    GROUP BY ROLLUP (d.division)
)
SELECT division, total, compliant,
       CAST(round_even(compliant / nullif(total, 0) * 100, 0) AS INT) AS pct,
       CASE WHEN pct < 40 THEN 0 WHEN pct < 60 THEN 1 WHEN pct <= 70 THEN 3 WHEN pct > 70 THEN 5
       END AS points
FROM counts

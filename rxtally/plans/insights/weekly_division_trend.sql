WITH weeks AS (
    SELECT division, CAST(date_trunc('week', day) AS DATE) AS week_start,
           count(*) AS total, count(*) FILTER (v.compliant) AS compliant,
           CAST(round_even(count(*) FILTER (v.compliant) / count(*) * 100, 0) AS INT) AS pct
    FROM visit_compliance v
    JOIN unit_divisions USING (unit)
    GROUP BY division, week_start
)
SELECT w.*,
       CASE WHEN w.pct < 40 THEN 0 WHEN w.pct < 60 THEN 1 WHEN w.pct <= 70 THEN 3 ELSE 5
       END AS points,
       w.pct - earlier.pct AS pct_change,
       CAST(rank() OVER (PARTITION BY w.week_start ORDER BY w.pct DESC) AS INT) AS week_rank
FROM weeks w
LEFT JOIN weeks earlier ON earlier.division = w.division AND earlier.week_start = w.week_start - 7

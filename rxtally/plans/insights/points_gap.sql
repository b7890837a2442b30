WITH fixes AS (
    SELECT coalesce(d.division, 'Всего') AS division,
           count(*) FILTER (state = 'no_show' OR (state = 'void' AND status IS NULL)) AS fixable
    FROM visit_compliance
    JOIN unit_divisions d USING (unit)
    LEFT JOIN booking_states USING (patient, day)
    GROUP BY ROLLUP (d.division)
), trials AS (
    SELECT *, unnest(generate_series(0, total - compliant)) AS fixed
    FROM report_indicator_score
    WHERE total > 0
), outcomes AS (
    SELECT division, points, fixed, round_even((compliant + fixed) / total * 100, 0) AS reached,
           CASE WHEN reached < 40 THEN 0 WHEN reached < 60 THEN 1 WHEN reached <= 70 THEN 3 ELSE 5
           END AS earned
    FROM trials
)
SELECT division, points, min(fixed) FILTER (earned > points) AS needed, fixable,
       max(earned) FILTER (fixed = fixable) AS points_if_fixed
FROM outcomes
JOIN fixes USING (division)
GROUP BY division, points, fixable

WITH visits AS (
    SELECT division AS d, coalesce(category_code, '(none)') AS c, isodow(day)::VARCHAR AS w,
           patient, compliant AS is_compliant
    FROM visit_compliance
    JOIN unit_divisions USING (unit)
)
SELECT coalesce(d, '(all)') AS division, coalesce(c, '(all)') AS category_code,
       coalesce(w, '(all)') AS weekday, count(*) AS total,
       count(*) FILTER (is_compliant) AS compliant, count(DISTINCT patient) AS patients,
       compliant / total AS rate
FROM visits
GROUP BY CUBE (d, c, w)
HAVING total > 0

WITH pairs AS (
    SELECT department, unit FROM listed_units
    UNION SELECT department, unit FROM register_rows
    UNION SELECT department, unit FROM register_workbooks
)
SELECT department, unit,
       EXISTS (SELECT 1 FROM listed_units m WHERE (m.department, m.unit) = (p.department, p.unit))
           AS listed,
       (SELECT count(*) FROM register_rows r
        WHERE r.department = p.department AND r.unit = p.unit) AS line_count,
       (SELECT count(*) FROM register_workbooks w
        WHERE w.department = p.department AND w.unit = p.unit) AS file_count,
       division, count(*) OVER (PARTITION BY unit) > 1 AS shared_name
FROM pairs p
JOIN unit_divisions USING (unit)

WITH days AS (
    SELECT patient, day, unit, compliant,
           max(day) FILTER (compliant) OVER (PARTITION BY patient) AS last_compliant
    FROM visit_compliance
    QUALIFY row_number() OVER (PARTITION BY patient, day ORDER BY src_seq, src_row) = 1
)
SELECT patient, count(*) AS visit_days, count(*) FILTER (NOT compliant) AS bypass_days,
       count(*) FILTER (last_compliant IS NULL OR day > last_compliant) AS current_run,
       max(day) AS last_day, arg_max(unit, day) AS last_unit
FROM days
GROUP BY patient
HAVING bypass_days >= 3

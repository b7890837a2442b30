WITH doctors AS (
    SELECT unit, upper(v.doctor) AS doctor, count(*) AS total,
           count(*) FILTER (NOT compliant) AS bypassed
    FROM visit_compliance v
    WHERE v.doctor IS NOT NULL
    GROUP BY unit, upper(v.doctor)
)
SELECT *, bypassed / total AS bypass_rate, CAST(rank() OVER ranking AS INT) AS unit_rank,
       sum(bypassed) OVER ranking / nullif(sum(bypassed) OVER (PARTITION BY unit), 0)
           AS cumulative_share
FROM doctors
WINDOW ranking AS (PARTITION BY unit ORDER BY bypassed DESC)

SELECT unit, count(*) AS total, count(*) FILTER (v.compliant) AS compliant,
       CAST(round_even(100 * count(*) FILTER (v.compliant) / count(*), 0) AS INT) AS pct
FROM visit_compliance v
GROUP BY unit

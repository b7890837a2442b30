SELECT unit, day, count(*) AS total, count(*) FILTER (v.compliant) AS compliant
FROM visit_compliance v
GROUP BY unit, day

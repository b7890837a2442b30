SELECT unit, cabinet, count(*) AS visits, count(DISTINCT patient) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY unit) AS unit_share,
       count(*) / sum(count(*)) OVER (PARTITION BY cabinet) AS cabinet_share,
       EXISTS (SELECT 1 FROM cabinets c WHERE c.cabinet = v.cabinet AND c.prescribing)
           AS prescribing
FROM visit_compliance v
WHERE compliant AND cabinet IS NOT NULL
GROUP BY unit, cabinet

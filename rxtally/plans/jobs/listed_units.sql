-- Each unit of the current manifest once, with its first place among all units.
SELECT department, unit, CAST(min(place) AS INT) AS unit_seq
FROM (SELECT *, row_number() OVER (ORDER BY department_pos, unit_pos) AS place
      FROM read_org_manifest
      WHERE unit_pos > 0)
WHERE department IS NOT NULL AND unit IS NOT NULL
GROUP BY department, unit

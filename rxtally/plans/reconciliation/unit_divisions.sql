-- The dashboard division of every unit name that occurs anywhere.
SELECT unit,
       CASE WHEN regexp_matches(unit, '^ОСП \p{Nd}') THEN left(unit, 5)
            WHEN starts_with(unit, 'ЦАОП') THEN 'ЦАОП'
            WHEN starts_with(unit, 'Ленинградская') THEN 'Ленинградская 9'
            ELSE '0' END AS division
FROM (SELECT unit FROM register_rows
      UNION SELECT unit FROM register_workbooks
      UNION SELECT unit FROM read_org_manifest)

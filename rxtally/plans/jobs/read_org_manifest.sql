WITH newest AS (
    SELECT from_json(arg_max(document, manifest_id),
        '{"departments": [{"department": "VARCHAR", "units": [{"name": "VARCHAR"}]}]}'
    ).departments AS departments
    FROM org_manifest
), entries AS (
    SELECT generate_subscripts(departments, 1) AS place, unnest(departments) AS entry FROM newest
)
SELECT CAST(place AS INT) AS department_pos,
       CAST(generate_subscripts(entry.units, 1) AS INT) AS unit_pos,
       entry.department AS department, unnest(entry.units).name AS unit
FROM entries
UNION ALL
SELECT CAST(place AS INT), 0, entry.department, NULL
FROM entries
WHERE coalesce(len(entry.units), 0) = 0

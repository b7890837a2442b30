SELECT patient, day, count(*) AS visits, count(DISTINCT department) AS departments,
       string_agg(DISTINCT unit, '; ' ORDER BY unit) AS units,
       CASE WHEN visits = departments THEN 'departments' WHEN departments = 1 THEN 'date_spelling'
            ELSE 'both' END AS cause
FROM prescription_visits
GROUP BY patient, day
HAVING count(*) >= 2

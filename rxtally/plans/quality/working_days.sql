-- The finished Mondays to Fridays of the year, numbered.
SELECT CAST(moment AS DATE) AS day, row_number() OVER (ORDER BY moment) AS day_number
FROM generate_series(DATE '2024-01-01', DATE '2024-03-27', INTERVAL 1 DAY) AS days(moment)
WHERE isodow(moment) <= 5

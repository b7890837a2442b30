WITH delivered AS (
    SELECT department, unit, day FROM register_rows JOIN readable_dates ON date_text = issued_raw
), due AS (
    SELECT department, unit, unnest((SELECT list(day) FROM working_days)) AS day FROM listed_units
), missing AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY department, unit ORDER BY day) AS stretch
    FROM due
    JOIN working_days USING (day)
    ANTI JOIN delivered USING (department, unit, day)
)
SELECT department, unit, min(day) AS first_day, max(day) AS last_day,
       CAST(count(*) AS INT) AS missing_days
FROM missing
GROUP BY department, unit, stretch

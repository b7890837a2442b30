WITH counts AS (
    SELECT unit, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS visits,
           avg(compliant::INT) AS rate
    FROM visit_compliance
    GROUP BY unit, week
), weeks AS (
    SELECT *, visits / sum(visits) OVER (PARTITION BY week) AS share FROM counts
), pairs AS (
    SELECT coalesce(later.week, earlier.week + 7) AS week_start,
           coalesce(later.unit, earlier.unit) AS unit,
           coalesce(earlier.rate, later.rate) AS r0, coalesce(later.rate, earlier.rate) AS r1,
           coalesce(earlier.share, 0) AS s0, coalesce(later.share, 0) AS s1
    FROM weeks earlier
    FULL JOIN weeks later ON later.unit = earlier.unit AND later.week = earlier.week + 7
)
SELECT week_start, unit,
       100 * (r1 - r0) * (s0 + s1) / 2 AS rate_effect, 100 * (s1 - s0) * (r0 + r1) / 2 AS mix_effect
FROM pairs
WHERE week_start IN (SELECT week FROM weeks) AND week_start - 7 IN (SELECT week FROM weeks)

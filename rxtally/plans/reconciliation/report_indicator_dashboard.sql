SELECT CAST(row_number() OVER (ORDER BY division = 'Период', division = 'Всего', division) AS INT)
           AS position,
       division, value
FROM (SELECT division, CAST(pct AS VARCHAR) AS value FROM report_indicator_score
      UNION ALL SELECT 'Период', 'c 2024-03-25 по 2024-03-27')

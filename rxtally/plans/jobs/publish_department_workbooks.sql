WITH characters AS (
    SELECT department, unnest(string_split(department, '')) AS symbol,
           generate_subscripts(string_split(department, ''), 1) AS place
    FROM (SELECT DISTINCT department FROM read_org_manifest)
), departments AS (
    SELECT department,
           string_agg(CASE WHEN contains('\/:*?"<>|', symbol) OR (place = 1 AND symbol IN ('.', '_'))
                           THEN '%' || hex(symbol) ELSE symbol END, '' ORDER BY place) AS stem
    FROM characters
    GROUP BY department
)
SELECT department,
       stem || ' - нет записи в кабинет выписки рецептов на 2024-03-28.xlsx' AS file_name,
       count(patient) AS row_count,
       CAST(5 + greatest(length('Отделение'), max(length(unit))) AS INT) AS unit_width,
       CAST(5 + length('Дата выписки') AS INT) AS date_width,
       CAST(5 + greatest(length('СНИЛС'), max(length(insurance_id))) AS INT) AS insurance_width,
       CAST(5 + greatest(length('ФИО пациента'), max(length(patient))) AS INT) AS patient_width
FROM departments
LEFT JOIN report_missing_booking USING (department)
GROUP BY department, stem

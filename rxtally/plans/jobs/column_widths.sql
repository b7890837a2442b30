WITH cells AS (
    SELECT department,
           unnest(['unit', 'rx_number', 'issued_raw', 'doctor', 'insurance_id', 'patient_raw',
                   'category_code', 'address', 'drug']) AS column_name,
           unnest(['Отделение', 'Серия и номер', 'Дата выписки', 'ФИО врача', 'СНИЛС',
                   'ФИО пациента', 'Код категории', 'Адрес', 'Препарат']) AS header,
           unnest([unit, rx_number, issued_raw, doctor, insurance_id, patient_raw,
                   category_code, address, drug]) AS cell
    FROM register_rows
)
SELECT department, column_name,
       CAST(5 + max(greatest(length(header), length(cell))) AS INT) AS width
FROM cells
GROUP BY department, column_name

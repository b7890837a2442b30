-- Usable lines that carry a plausible insurance number.
SELECT *, regexp_replace(insurance_id, '[^0-9]', '', 'g') AS insurance_number
FROM usable_lines
WHERE length(insurance_number) = 11 AND insurance_number <> '00000000000'

WITH merged AS (
    SELECT *, string_split(patient_raw, ' ') AS words,
           upper(words[2] || ' ' || words[3] || ' ' || replace(words[4], ',', '')) AS patient
    FROM upsert_booking_corrections
    JOIN readable_dates ON date_text = slot_raw
    WHERE site IS NULL OR NOT regexp_matches(lower(site), 'максимум|итог|среднее|количество')
), kept AS (
    SELECT patient, day, status FROM merged
    QUALIFY row_number() OVER (
        PARTITION BY patient, day ORDER BY src_seq NULLS LAST, src_row, correction_id) = 1
), verdicts AS (
    SELECT unit, compliant AS was,
           coalesce(status NOT IN ('Неявка', 'Запись отменена', 'Запись перенесена'), false) AS is_now
    FROM visit_compliance
    LEFT JOIN kept USING (patient, day)
)
SELECT unit, count(*) AS total,
       count(*) FILTER (was) AS compliant_before, count(*) FILTER (is_now) AS compliant_after,
       count(*) FILTER (is_now AND NOT was) AS gained, count(*) FILTER (was AND NOT is_now) AS lost,
       CAST(round_even(100 * compliant_after / total, 0) AS INT) AS pct_after
FROM verdicts
GROUP BY unit

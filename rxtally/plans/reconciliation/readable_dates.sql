-- Every date text of the feeds that names a real moment, with that moment.
WITH texts AS (
    SELECT slot_raw AS date_text FROM booking_rows
    UNION SELECT slot_raw FROM booking_corrections
    UNION SELECT issued_raw FROM register_rows
)
SELECT date_text,
       try_strptime(trim(date_text, ' '), [
           '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S',
           '%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S'
       ]) AS moment,
       CAST(moment AS DATE) AS day
FROM texts
WHERE regexp_full_match(
          trim(date_text, ' '), '(\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4})( \d\d?:\d\d(:\d\d)?)?')
  AND year(moment) >= 1

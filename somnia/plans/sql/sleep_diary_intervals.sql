-- Clean lights-off / lights-on intervals from every diary sheet and naps.
WITH d AS (SELECT DISTINCT * FROM sleep_diary),
c AS (
    SELECT sheet, upper(trim(participant_no)) AS subject_id, date_gotosleep, date_finalawake,
           CASE WHEN length(gotosleep) - length(replace(gotosleep, ':', '')) = 2
                THEN regexp_replace(gotosleep, '[^0-9:]', '', 'g') END AS off_raw,
           CASE WHEN length(finalawake) - length(replace(finalawake, ':', '')) = 2
                THEN regexp_replace(finalawake, '[^0-9:]', '', 'g') END AS on_raw
    FROM d
), t AS (
    SELECT *, try_strptime(off_raw, '%H:%M:%S') AS off_t, try_strptime(on_raw, '%H:%M:%S') AS on_t
    FROM c
    WHERE regexp_full_match(off_raw, '\d{1,2}:\d{1,2}:\d{1,2}') AND regexp_full_match(on_raw, '\d{1,2}:\d{1,2}:\d{1,2}')
), v AS (
    SELECT * FROM t WHERE off_t IS NOT NULL AND on_t IS NOT NULL
), iv AS (
    SELECT subject_id, sheet,
           CAST(CASE WHEN sheet = 'single_date'
                     THEN CASE WHEN hour(off_t) > 12 THEN date_gotosleep ELSE date_gotosleep + 1 END
                     ELSE date_gotosleep END AS TIMESTAMP)
             + to_seconds(hour(off_t) * 3600 + minute(off_t) * 60 + second(off_t)) AS lights_off,
           CAST(CASE WHEN sheet = 'single_date' THEN date_gotosleep + 1 ELSE date_finalawake END AS TIMESTAMP)
             + to_seconds(hour(on_t) * 3600 + minute(on_t) * 60 + second(on_t)) AS lights_on,
           sheet = 'naps' AS is_nap
    FROM v
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, lights_off, is_nap ORDER BY sheet, lights_on) AS rn FROM iv
)
SELECT subject_id, sheet, lights_off, lights_on, is_nap FROM r WHERE rn = 1

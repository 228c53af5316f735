-- Dense 30 s grid of enrolment periods; an epoch in several periods belongs to the latest start.
WITH p AS (
    SELECT subject_id, start_timestamp AS s, end_timestamp AS e
    FROM participation
    WHERE end_timestamp IS NOT NULL AND start_timestamp <= end_timestamp
), t AS (
    SELECT subject_id, s, e, unnest(generate_series(s, e, INTERVAL 30 SECOND)) AS epoch_ts FROM p
), r AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, epoch_ts ORDER BY s DESC, e DESC) AS rn FROM t
), g AS (
    SELECT subject_id, epoch_ts, s, e, CAST(epoch_ts - INTERVAL 12 HOUR AS DATE) AS noon_day FROM r WHERE rn = 1
)
SELECT subject_id, epoch_ts, s AS period_start,
       CAST(date_diff('day', min(noon_day) OVER (PARTITION BY subject_id), noon_day) AS INTEGER) AS day,
       epoch_ts >= e - INTERVAL 24 HOUR AS lab_day
FROM g

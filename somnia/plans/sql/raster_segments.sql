-- uses: participation_grid, merge_scorer_timeline, daily_diary_segments
-- Raster segments: per subject, noon-day, source and layer, runs of flagged epochs (end one epoch
-- after the last), plus diary nights and naps clipped to noon-days.
WITH t AS (
    SELECT m.*, g.day FROM merge_scorer_timeline m
    JOIN participation_grid g ON g.subject_id = m.subject_id AND g.epoch_ts = m.epoch_ts
), st AS (
    SELECT subject_id, epoch_ts, day, 'model' AS source, 'sleep' AS layer, coalesce(pred = 1, false) AS f FROM t
    UNION ALL SELECT subject_id, epoch_ts, day, 'model', 'missing', pred IS NULL FROM t
    UNION ALL SELECT subject_id, epoch_ts, day, 'model', 'cv', coalesce(is_cv_prediction, false) FROM t
    UNION ALL SELECT subject_id, epoch_ts, day, 'biobank', 'sleep', coalesce(biobank_sleep = 1, false) FROM t
    UNION ALL SELECT subject_id, epoch_ts, day, 'biobank', 'missing', biobank_sleep IS NULL FROM t
    UNION ALL SELECT subject_id, epoch_ts, day, 'psg', 'sleep', coalesce(psg_sleep = 1, false) FROM t
    UNION ALL SELECT subject_id, epoch_ts, day, 'psg', 'missing', psg_sleep IS NULL FROM t
    UNION ALL SELECT subject_id, epoch_ts, day, 'aws', 'sleep', coalesce(aws_sleep = 1, false) FROM t
    UNION ALL SELECT subject_id, epoch_ts, day, 'aws', 'missing', aws_sleep IS NULL FROM t
), s AS (
    SELECT *, CASE WHEN f AND NOT coalesce(lag(f) OVER (PARTITION BY subject_id, day, source, layer ORDER BY epoch_ts), false)
                   THEN 1 ELSE 0 END AS starts
    FROM st
), g AS (
    SELECT *, sum(starts) OVER (PARTITION BY subject_id, day, source, layer ORDER BY epoch_ts ROWS UNBOUNDED PRECEDING) AS seg
    FROM s
), first_day AS (
    SELECT subject_id, min(CAST(epoch_ts - INTERVAL 12 HOUR AS DATE)) AS fd FROM merge_scorer_timeline GROUP BY subject_id
)
SELECT subject_id, day, source, layer, min(epoch_ts) AS seg_start, max(epoch_ts) + INTERVAL 30 SECOND AS seg_end
FROM g WHERE f GROUP BY subject_id, day, source, layer, seg
UNION ALL
SELECT d.subject_id, CAST(date_diff('day', f.fd, d.noon_day) AS INTEGER), 'diary',
       CASE WHEN d.is_nap THEN 'nap' ELSE 'diary' END, d.seg_start, d.seg_end
FROM daily_diary_segments d JOIN first_day f ON f.subject_id = d.subject_id

-- uses: merge_scorer_timeline
-- Maximal runs of consecutive sleep epochs per scorer and subject; 0 or NULL ends a bout.
WITH st AS (
    SELECT 'model' AS source, subject_id, epoch_ts, pred AS v FROM merge_scorer_timeline
    UNION ALL SELECT 'biobank', subject_id, epoch_ts, biobank_sleep FROM merge_scorer_timeline
    UNION ALL SELECT 'psg', subject_id, epoch_ts, psg_sleep FROM merge_scorer_timeline
    UNION ALL SELECT 'aws', subject_id, epoch_ts, aws_sleep FROM merge_scorer_timeline
), f AS (
    SELECT *, CASE WHEN v = 1 AND coalesce(lag(v) OVER (PARTITION BY source, subject_id ORDER BY epoch_ts), 0) <> 1
                   THEN 1 ELSE 0 END AS starts
    FROM st
), g AS (
    SELECT *, sum(starts) OVER (PARTITION BY source, subject_id ORDER BY epoch_ts ROWS UNBOUNDED PRECEDING) AS b
    FROM f
)
SELECT source, subject_id, min(epoch_ts) AS bout_start, max(epoch_ts) AS bout_end, count(*) AS n_epochs
FROM g WHERE v = 1 GROUP BY source, subject_id, b

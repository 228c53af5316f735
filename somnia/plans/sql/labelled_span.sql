-- uses: merge_scorer_timeline
-- Per subject the timeline from the first to the last lab-labelled epoch, with unlabelled epochs counted.
WITH s AS (
    SELECT subject_id, min(epoch_ts) FILTER (WHERE psg_sleep IS NOT NULL) AS a,
           max(epoch_ts) FILTER (WHERE psg_sleep IS NOT NULL) AS b
    FROM merge_scorer_timeline GROUP BY subject_id
)
SELECT t.subject_id, s.a AS span_start, s.b AS span_end, count(*) AS n_epochs,
       count(*) FILTER (WHERE t.psg_sleep IS NULL) AS n_unlabelled
FROM merge_scorer_timeline t JOIN s ON s.subject_id = t.subject_id
WHERE s.a IS NOT NULL AND t.epoch_ts BETWEEN s.a AND s.b
GROUP BY t.subject_id, s.a, s.b

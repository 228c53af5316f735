-- uses: merge_scorer_timeline
-- Runs of lab-labelled epochs that all three other scorers contradict: epochs 30 s apart share the time of a run's start.
WITH d AS (
    SELECT subject_id, epoch_ts, psg_sleep,
           epoch_ts - to_seconds(30 * row_number() OVER (PARTITION BY subject_id, psg_sleep, epoch_us(epoch_ts) % 30000000 ORDER BY epoch_ts)) AS run
    FROM merge_scorer_timeline
    WHERE pred <> psg_sleep AND biobank_sleep <> psg_sleep AND aws_sleep <> psg_sleep
)
SELECT subject_id, min(epoch_ts) AS stretch_start, max(epoch_ts) + INTERVAL 30 SECOND AS stretch_end, count(*) AS n_epochs, psg_sleep
FROM d GROUP BY subject_id, psg_sleep, run

-- uses: merge_scorer_timeline
-- Timeline epochs where a scorer and the lab label are both known: (source, subject, epoch, truth, predicted).
SELECT 'model' AS source, subject_id, epoch_ts, psg_sleep AS truth, pred AS predicted
FROM merge_scorer_timeline WHERE psg_sleep IS NOT NULL AND pred IS NOT NULL
UNION ALL
SELECT 'biobank', subject_id, epoch_ts, psg_sleep, biobank_sleep
FROM merge_scorer_timeline WHERE psg_sleep IS NOT NULL AND biobank_sleep IS NOT NULL
UNION ALL
SELECT 'aws', subject_id, epoch_ts, psg_sleep, aws_sleep
FROM merge_scorer_timeline WHERE psg_sleep IS NOT NULL AND aws_sleep IS NOT NULL

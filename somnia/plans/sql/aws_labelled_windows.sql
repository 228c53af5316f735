-- uses: build_training_windows, parse_aws_labels
-- Labelled windows relabelled with the actigraphy state of the centre's minute.
SELECT w.subject_id, w.central_epoch_id, w.central_epoch_ts, CAST(a.aws_sleep AS FLOAT) AS label, w.label AS gate_label
FROM build_training_windows w
JOIN parse_aws_labels a ON a.subject_id = w.subject_id AND a.minute_ts = date_trunc('minute', w.central_epoch_ts)
WHERE w.split = 'labelled' AND a.aws_sleep IS NOT NULL

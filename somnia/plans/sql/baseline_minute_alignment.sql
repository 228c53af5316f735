-- uses: parse_aws_labels, parse_baseline_wall_clock
-- Every actigraphy minute beside the baseline epoch starting exactly on it.
SELECT a.subject_id, a.minute_ts, a.aws_sleep, b.biobank_sleep
FROM parse_aws_labels a
LEFT JOIN parse_baseline_wall_clock b ON b.subject_id = a.subject_id AND b.epoch_ts = a.minute_ts

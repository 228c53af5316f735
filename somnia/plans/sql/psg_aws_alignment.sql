-- uses: parse_psg_stages, parse_aws_labels
-- Each lab epoch beside the actigraphy minute containing it.
SELECT p.subject_id, p.epoch_ts, p.psg_sleep, a.aws_sleep, a.aws_interval_status
FROM parse_psg_stages p
JOIN parse_aws_labels a ON a.subject_id = p.subject_id AND a.minute_ts = date_trunc('minute', p.epoch_ts)

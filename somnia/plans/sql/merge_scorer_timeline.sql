-- uses: participation_grid, upsert_predictions, parse_baseline_wall_clock, parse_psg_stages, parse_aws_labels
-- The grid with every scorer left-joined: model and lab by epoch, actigraphy by the epoch's minute.
SELECT g.subject_id, g.epoch_ts, date_trunc('minute', g.epoch_ts) AS epoch_ts_minutes,
       m.pred, coalesce(m.is_cv, false) AS is_cv_prediction,
       b.biobank_sleep, p.psg_sleep, a.aws_sleep, a.aws_interval_status
FROM participation_grid g
LEFT JOIN upsert_predictions m ON m.subject_id = g.subject_id AND m.epoch_ts = g.epoch_ts
LEFT JOIN parse_baseline_wall_clock b ON b.subject_id = g.subject_id AND b.epoch_ts = g.epoch_ts
LEFT JOIN parse_psg_stages p ON p.subject_id = g.subject_id AND p.epoch_ts = g.epoch_ts
LEFT JOIN parse_aws_labels a ON a.subject_id = g.subject_id AND a.minute_ts = date_trunc('minute', g.epoch_ts)

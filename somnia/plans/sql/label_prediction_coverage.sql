-- uses: parse_psg_stages, upsert_predictions
-- Per labelled subject: lab epochs, those with no current model score, and their percentage.
SELECT p.subject_id, count(*) AS n_labels, count(*) FILTER (WHERE u.epoch_ts IS NULL) AS n_unmatched,
       100.0 * count(*) FILTER (WHERE u.epoch_ts IS NULL) / count(*) AS unmatched_pct
FROM parse_psg_stages p
LEFT JOIN upsert_predictions u ON u.subject_id = p.subject_id AND u.epoch_ts = p.epoch_ts
GROUP BY p.subject_id

-- uses: upsert_predictions, parse_psg_stages
-- Current model scores inner-joined to lab labels: (subject, y, p).
SELECT u.subject_id, p.psg_sleep AS y, u.score AS p
FROM upsert_predictions u JOIN parse_psg_stages p ON p.subject_id = u.subject_id AND p.epoch_ts = u.epoch_ts

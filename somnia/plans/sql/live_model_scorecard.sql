-- uses: upsert_predictions, parse_psg_stages
-- The model's counts, F1 and sleep shares against lab labels, per subject and over all subjects.
WITH c AS (
    SELECT p.subject_id, count(*) AS n,
           count(*) FILTER (WHERE psg_sleep = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE psg_sleep = 0 AND pred = 1) AS fp,
           count(*) FILTER (WHERE psg_sleep = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE psg_sleep = 0 AND pred = 0) AS tn
    FROM upsert_predictions p JOIN parse_psg_stages l ON l.subject_id = p.subject_id AND l.epoch_ts = p.epoch_ts
    GROUP BY ROLLUP (p.subject_id)
), f AS (
    SELECT *, coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_sleep, coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0) AS f1_wake
    FROM c WHERE n > 0
)
SELECT subject_id, n, tp, fp, fn, tn, f1_sleep, (f1_sleep + f1_wake) / 2 AS f1_macro,
       (tp + fn) / n AS label_rate, (tp + fp) / n AS predicted_rate
FROM f

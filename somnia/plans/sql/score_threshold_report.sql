-- uses: upsert_predictions, parse_psg_stages
-- Every pair of an out-of-fold score and a lab label is judged at each threshold.
WITH c AS (
    SELECT i, count(*) AS n,
           count(*) FILTER (WHERE psg_sleep = 1 AND score > i / 20.0::DOUBLE) AS tp, count(*) FILTER (WHERE psg_sleep = 0 AND score > i / 20.0::DOUBLE) AS fp,
           count(*) FILTER (WHERE psg_sleep = 1 AND score <= i / 20.0::DOUBLE) AS fn, count(*) FILTER (WHERE psg_sleep = 0 AND score <= i / 20.0::DOUBLE) AS tn
    FROM upsert_predictions p JOIN parse_psg_stages l ON l.subject_id = p.subject_id AND l.epoch_ts = p.epoch_ts, range(1, 20) t(i)
    WHERE is_cv GROUP BY i
), f AS (
    SELECT *, (coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) + coalesce(2.0 * tn / nullif(2 * tn + fp + fn, 0), 0)) / 2 AS f1_macro FROM c
)
SELECT i / 20.0::DOUBLE AS threshold, n, f1_macro, coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity, coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
       100.0 * (fp - fn) / nullif(tp + fn, 0) AS sleep_bias_pct,
       row_number() OVER (ORDER BY f1_macro DESC, abs(i - 10), i) = 1 AS is_best
FROM f

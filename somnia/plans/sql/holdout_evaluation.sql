-- uses: parse_psg_stages
-- Held-out lab subjects (no out-of-fold row): coverage and macro scores of their ordinary predictions.
WITH cv AS (
    SELECT DISTINCT subject_id FROM model_predictions WHERE starts_with(file_name, 'model_excl_')
), lab AS (
    SELECT * FROM parse_psg_stages WHERE subject_id NOT IN (SELECT subject_id FROM cv)
), ranked AS (
    SELECT subject_id, epoch_ts, score,
           row_number() OVER (PARTITION BY subject_id, epoch_ts ORDER BY score DESC, file_name) AS rn
    FROM model_predictions WHERE NOT starts_with(file_name, 'model_excl_')
), pr AS (
    SELECT subject_id, epoch_ts, CAST(score > 0.5 AS INTEGER) AS pred FROM ranked WHERE rn = 1
), j AS (
    SELECT l.psg_sleep AS t, pr.pred AS p FROM lab l
    LEFT JOIN pr ON pr.subject_id = l.subject_id AND pr.epoch_ts = l.epoch_ts
), c AS (
    SELECT count(*) AS n_labels, count(*) FILTER (WHERE p IS NULL) AS n_unmatched,
           count(*) FILTER (WHERE t = 1 AND p = 1) AS tp, count(*) FILTER (WHERE t = 0 AND p = 1) AS fp,
           count(*) FILTER (WHERE t = 1 AND p = 0) AS fn, count(*) FILTER (WHERE t = 0 AND p = 0) AS tn
    FROM j
), v AS (
    SELECT *, tp + fp + fn + tn AS n,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec1,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS prec0,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec1,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS rec0,
           CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f11,
           CASE WHEN 2 * tn + fp + fn > 0 THEN 2 * tn / (2 * tn + fp + fn) ELSE 0 END AS f10
    FROM c
), k AS (
    SELECT *, CASE WHEN n > 0 THEN (tp + tn) / n END AS po,
           CASE WHEN n > 0 THEN ((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn)) / (n * n) END AS pe
    FROM v
)
SELECT n_labels,
       CASE WHEN n_labels > 0 THEN 100.0 * n_unmatched / n_labels END AS unmatched_pct,
       round_even(100 * (f10 + f11) / 2, 2) AS f1_macro,
       round_even(100 * (rec0 + rec1) / 2, 2) AS recall_macro,
       round_even(100 * (prec0 + prec1) / 2, 2) AS precision_macro,
       round_even(100 * CASE WHEN pe < 1 THEN (po - pe) / (1 - pe) END, 2) AS kappa,
       round_even(100 * rec0, 2) AS specificity,
       round_even(100 * prec0, 2) AS npv
FROM k

-- uses: _scorer_pairs
-- Share of sleep among lab labels and model predictions, per subject and over all pairs (subject NULL).
WITH p AS (SELECT subject_id, truth, predicted FROM _scorer_pairs WHERE source = 'model')
SELECT subject_id, count(*) AS n, avg(truth) AS label_rate, avg(predicted) AS predicted_rate FROM p GROUP BY subject_id
UNION ALL
SELECT NULL, count(*), avg(truth), avg(predicted) FROM p

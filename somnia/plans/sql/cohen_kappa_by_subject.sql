-- uses: _scorer_pairs
-- Cohen's kappa of model predictions against lab labels, per subject and overall (subject NULL).
WITH p AS (SELECT subject_id, truth, predicted FROM _scorer_pairs WHERE source = 'model'),
g AS (
    SELECT subject_id, count(*) AS n, avg(CASE WHEN truth = predicted THEN 1.0 ELSE 0.0 END) AS po,
           avg(truth) AS t1, avg(predicted) AS p1
    FROM p GROUP BY subject_id
    UNION ALL
    SELECT NULL, count(*), avg(CASE WHEN truth = predicted THEN 1.0 ELSE 0.0 END), avg(truth), avg(predicted) FROM p
), k AS (SELECT *, t1 * p1 + (1 - t1) * (1 - p1) AS pe FROM g)
SELECT subject_id, n, CASE WHEN pe < 1 THEN (po - pe) / (1 - pe) END AS kappa FROM k
